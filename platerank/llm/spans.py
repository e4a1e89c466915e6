"""Finding, listing and masking spans of the column ``text``, with built-in functions only.

A span is ``(start, rank, end, kind)``: offsets in code points from 0 with the end excluded, and
the kind's place in its list of detectors. So sorting spans orders them by start, then by kind.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr

from platerank.llm.expressions import let, regex_literal, prefix_scan_sql
from platerank.llm.tables import join_findings, with_doc_key, materialize


class Detector(NamedTuple):
    """Finds the leftmost, non-overlapping matches of ``pattern``, less those that fail ``test``.

    ``test`` is SQL over ``found.value``. A text with no match of ``needs`` is not searched.
    """

    kind: str
    pattern: str
    test: str = "true"
    needs: str = ""


def find_matches_sql(pattern: str, needs: str = "") -> str:
    """Each match as ``(start, end, value)``, with the gaps ``before`` and ``after`` it."""
    literal = regex_literal(pattern)
    located = let(
        "transform(values, (value, i) -> named_struct('start', ends[i] - length(value), "
        "'end', ends[i], 'value', value, 'before', gaps[i], 'after', gaps[i + 1]))",
        gaps=f"split(text, {literal}, -1)",
        ends=prefix_scan_sql(
            "transform(values, (value, i) -> length(gaps[i]) + length(value))",
            "{} + {}",
        ),
    )
    found = let(
        f"if(size(values) = 0, array(), {located})",
        values=f"regexp_extract_all(text, {literal}, 0)",
    )
    return (
        f"if(text RLIKE {regex_literal(needs)}, {found}, array())" if needs else found
    )


def detect_spans_sql(detectors: Sequence[Detector]) -> str:
    """The sorted spans that the detectors find. Spans of different kinds may overlap."""
    kinds = (
        f"transform(filter({find_matches_sql(pattern, needs)}, found -> {test}), found -> "
        f"named_struct('start', found.start, 'rank', {rank}, 'end', found.end, 'kind', '{kind}'))"
        for rank, (kind, pattern, test, needs) in enumerate(detectors)
    )
    return f"sort_array(concat({', '.join(kinds)}))"


def with_spans(
    documents: DataFrame, detectors: Sequence[Detector], added: DataFrame
) -> DataFrame:
    """The keyed documents with the detectors' spans as ``base``, and all their spans as ``spans``.

    ``added`` has a ``doc_key`` and a ``span`` for each further span.
    """
    added = materialize(
        added.groupBy("doc_key").agg(collect_set("span").alias("added"))
    )
    detected = with_doc_key(documents).selectExpr(
        "*", f"{detect_spans_sql(detectors)} AS base"
    )
    return join_findings(detected, added).selectExpr(
        "* EXCEPT (added)",
        "sort_array(concat(base, coalesce(added, array()))) AS spans",
    )


def build_span_report(marked: DataFrame, detectors: Sequence[Detector]) -> DataFrame:
    """For each row of ``with_spans``: counts and a digest of its base spans, and all its spans."""

    def listed(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    return marked.selectExpr(
        "doc_key.doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{d.kind}'))) AS n_{d.kind}"
            for d in detectors
        ),
        f"sha2({listed('base')}, 256) AS base_sha256",
        f"{listed('spans')} AS spans",
        "bigint(size(spans) - size(base)) AS n_added",
    )


def mask_spans(marked: DataFrame) -> DataFrame:
    """The original rows of ``with_spans``, with each span replaced by ``[kind]``.

    Overlapping spans become one, named after the first. A text without spans stays as it is.
    """

    # UTF-32 turns a code point offset into a byte offset, so a long text is not scanned per span.
    def between(start: str, end: str) -> str:
        piece = f"substring(wide, 4 * {start} + 1, 4 * ({end} - {start}))"
        return f"decode(concat(x'0000FEFF', {piece}), 'UTF-32')"

    masked = let(
        "concat_ws('', transform(spans, (s, i) -> if(s.start < covered[i], '', "
        f"concat({between('covered[i]', 's.start')}, '[', s.kind, ']'))), "
        f"{between('covered[size(spans)]', 'length(text)')})",
        wide="encode(text, 'UTF-32')",
        covered=prefix_scan_sql("concat(array(0), spans.end)", "greatest({}, {})"),
    )
    text = expr(f"if(size(spans) = 0, original.text, {masked})")
    return marked.select(col("original").withField("text", text).alias("row")).select(
        "row.*"
    )
