"""Main text extraction from web pages using per-host wrapper induction.

1. Parse each page once into text blocks and a *layout*: its token stream with repeats collapsed.
   Most pages of a host share a few layouts, so only distinct layouts are shuffled.
2. Progressively align each host's layouts into a wrapper. Hosts with many layouts are split across
   several wrappers, so every layout is used and no task has to hold an entire large host.
3. Aggregate per-slot statistics over distinct pages to identify the article slots.
4. Filter each page to the blocks in those slots.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.llm import wrappers
from platerank.llm.article_slots import SlotStats, select_article_slots
from platerank.llm.batches import Batches, iter_rows, slice_batches
from platerank.llm.expressions import ascii_lower
from platerank.llm.markup import read_page
from platerank.llm.tables import join_materialized, read_corpus, materialize

LAYOUTS_PER_WRAPPER = 256

_HOST_SQL = ascii_lower(
    r"regexp_extract(nvl(url, ''), r'^(?:[^/]*//)?(?:[^/?#@]*@)?([^/?#:]*)', 1)"
)
_INT_LIST_TYPE = pa.list_(pa.int32())


def _parse_pages(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "html"):
        layouts = []
        blocks = []
        slots = []
        link_chars = []
        for page in map(read_page, batch["html"].to_pylist()):
            layouts.append(wrappers.to_json(page.layout))
            blocks.append(page.blocks)
            link_chars.append(page.link_chars)
            slots.append([0] * len(page.blocks))
            for slot_idx, slot in enumerate(page.layout.slots()):
                for block_idx in slot.members:
                    slots[-1][block_idx] = slot_idx
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "layout": layouts,
                "blocks": pa.array(blocks, pa.list_(pa.string())),
                "slots": pa.array(slots, _INT_LIST_TYPE),
                "link_chars": pa.array(link_chars, _INT_LIST_TYPE),
            }
        )


def extract_layouts(pages: DataFrame) -> DataFrame:
    """Return each page's host, layout and blocks, with each block's slot and link text length."""
    return (
        pages.selectExpr(
            "bigint(page_id) AS page_id",
            "string(url) AS url",
            "make_valid_utf8(nvl(string(html), '')) AS html",
        )
        .mapInArrow(
            _parse_pages,
            "page_id bigint, url string, layout string, blocks array<string>, slots array<int>, "
            "link_chars array<int>",
        )
        .selectExpr("*", f"{_HOST_SQL} AS host")
        .selectExpr("*", "xxhash64(host, layout) AS layout_id")
        .selectExpr("*", "xxhash64(blocks, slots, link_chars) AS content")
    )


def _induce_wrappers(batches: Batches) -> Batches:
    for batch in batches:
        serialized_wrappers, slot_maps = [], []
        for layouts in batch["layouts"]:
            wrapper, maps = wrappers.induce_wrapper(
                list(map(wrappers.from_json, layouts.as_py()))
            )
            serialized_wrappers.append(wrappers.to_json(wrapper))
            slot_maps.append(maps)
        result = batch.drop_columns("layouts").append_column(
            "wrapper", pa.array(serialized_wrappers)
        )
        yield result.append_column(
            "slot_maps", pa.array(slot_maps, pa.list_(_INT_LIST_TYPE))
        )


def infer_wrappers(
    parsed_pages: DataFrame, layouts_per_wrapper: int = LAYOUTS_PER_WRAPPER
) -> DataFrame:
    """Infer wrappers from ``extract_layouts`` output: one row each, with a slot map per layout."""
    page_counts = parsed_pages.groupBy("layout_id").agg(
        expr("count(DISTINCT content) AS pages")
    )
    layouts = materialize(
        parsed_pages.select("host", "layout_id", "layout")
        .distinct()
        .join(page_counts, "layout_id")
    )
    wrapper_counts = materialize(
        layouts.groupBy("host").agg(
            expr(f"ceil(count(*) / {layouts_per_wrapper}) parts")
        )
    )
    return (
        join_materialized(layouts, wrapper_counts, ["host"], spread_by="layout_id")
        .groupBy("host", expr("xxhash64(host, pmod(layout_id, parts)) AS wrapper_id"))
        .agg(
            expr(
                "sort_array(collect_list(struct(pages, layout_id, layout)), false) AS all"
            )
        )
        .selectExpr(
            "* EXCEPT (all)",
            "all.pages",
            "all.layout_id layout_ids",
            "all.layout layouts",
        )
        .mapInArrow(
            _induce_wrappers,
            "host string, wrapper_id bigint, pages array<bigint>, layout_ids array<bigint>, "
            "wrapper string, slot_maps array<array<int>>",
        )
    )


def _compute_slot_stats(parsed_pages: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    slot_maps = materialize(
        host_wrappers.selectExpr(
            "wrapper_id", "inline(arrays_zip(layout_ids, slot_maps)) (layout_id, map)"
        )
    )
    block_stats = parsed_pages.selectExpr(
        "layout_id",
        "content",
        "transform(blocks, (block, i) -> named_struct('slot', slots[i], 'text', xxhash64(block), "
        "'chars', length(block), 'link_chars', link_chars[i])) AS blocks",
    ).distinct()
    return (
        join_materialized(block_stats, slot_maps, ["layout_id"], spread_by="content")
        .selectExpr(
            "wrapper_id",
            "inline(transform(blocks, b -> struct(map[b.slot] AS slot, b)))",
        )
        .groupBy("wrapper_id", "slot", "b.text", "b.chars")
        .agg(expr("count(*) AS blocks"), expr("min(b.link_chars) AS link_chars"))
        .groupBy("wrapper_id", "slot")
        .agg(
            expr("array(sum(blocks), count(*), sum(chars), sum(link_chars)) AS totals")
        )
        .groupBy("wrapper_id")
        .agg(expr("sort_array(collect_list(struct(slot, totals))).totals AS evidence"))
    )


def _select_slots(batches: Batches) -> Batches:
    for batch in slice_batches(batches, "wrapper"):
        slot_masks = []
        for wrapper, slot_totals, page_counts, slot_maps in iter_rows(
            [batch.drop_columns("layout_ids")]
        ):
            pages_per_slot = Counter()
            for count, slot_map in zip(page_counts, slot_maps):
                pages_per_slot.update(dict.fromkeys(slot_map, count))
            slot_stats = [
                SlotStats(pages_per_slot[slot], *sums)
                for slot, sums in enumerate(slot_totals or ())
            ]
            slot_masks += select_article_slots(
                wrappers.from_json(wrapper), slot_stats, slot_maps
            )
        mask_array = pa.array(slot_masks, pa.list_(pa.bool_()))
        yield pa.record_batch(
            {"layout_id": batch["layout_ids"].flatten(), "kept": mask_array}
        )


def extract_main_text(
    pages: DataFrame, layouts_per_wrapper: int = LAYOUTS_PER_WRAPPER
) -> DataFrame:
    """Return ``(page_id, url, text, n_chars)`` for each ``(page_id, url, html)`` row.

    The text contains the article's blocks in page order, one per line; ``<br>`` ends a block. It is
    empty for null or empty HTML and for boilerplate-only pages. Pages are parsed in full regardless
    of length or nesting depth. Pages without a URL are grouped as one host. If regions tie on
    weight, the first is selected. Duplicate rows get the same text and count once in the slot
    statistics. Null ids are allowed and extra columns are ignored.
    """
    parsed_pages = materialize(extract_layouts(pages))
    host_wrappers = materialize(infer_wrappers(parsed_pages, layouts_per_wrapper))
    slot_masks = materialize(
        host_wrappers.join(
            _compute_slot_stats(parsed_pages, host_wrappers), "wrapper_id", "left"
        )
        .select("layout_ids", "wrapper", "evidence", "pages", "slot_maps")
        .mapInArrow(_select_slots, "layout_id bigint, kept array<boolean>")
    )
    text_expr = (
        r"array_join(filter(blocks, (block, i) -> kept[slots[i]]), '\n') AS text"
    )
    return (
        join_materialized(parsed_pages, slot_masks, ["layout_id"], spread_by="page_id")
        .selectExpr("page_id", "url", text_expr)
        .selectExpr("*", "bigint(length(text)) AS n_chars")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text, removing menus, ads, comments and other boilerplate."""
    return extract_main_text(read_corpus(spark, data_dir, "pages"))
