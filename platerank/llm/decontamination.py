"""Detect benchmark contamination in documents using a prefix-filtered set join.

Each benchmark item is split into sliding windows, and each window is a set of shingles. A document
contains a window only if it contains all of its shingles, so the prefix filter joins on just one:
the rarest in the corpus. Length and position filters then prune windows that cannot fit, and the
remaining candidates are verified word by word (Xiao et al., "Efficient similarity joins for
near duplicate detection", 2008).

The corpus is scanned twice regardless of benchmark size. A small benchmark is broadcast. For a
large one, only a Bloom filter is broadcast, and a short excerpt around each match is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from platerank.llm.expressions import ascii_lower, let, regex_literal
from platerank.llm.tables import (
    MAX_BROADCAST_BYTES,
    TEXT_SQL,
    join_findings,
    join_materialized,
    with_doc_key,
    estimate_size_bytes,
    read_corpus,
    materialize,
)
from platerank.operators.ranking import first_per_key
from platerank.operators.skew import salted_join

WINDOW_WORDS = 10
SHINGLE_WORDS = 3
# Number of 64-bit Bloom filter cells. The false positive rate is about 6% at ten million shingles.
_BLOOM_FILTER_SIZE = 1 << 20

_LOWERCASE_WORD_PATTERN = regex_literal(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_MIXED_CASE_WORD_PATTERN = regex_literal(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words_sql(text_expr: str) -> str:
    return f"regexp_extract_all({ascii_lower(text_expr)}, {_LOWERCASE_WORD_PATTERN}, 0)"


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return ``(item_id, phrase)`` per window. Short items yield one window and empty items none."""
    phrases_expr = let(
        f"transform(sequence(1, greatest(size(words) - {window_words - 1}, 1)), "
        f"i -> array_join(slice(words, i, {window_words}), ' '))",
        words=_words_sql(TEXT_SQL),
    )
    windows_df = benchmark.selectExpr(
        "string(item_id) AS item_id", f"explode({phrases_expr}) AS phrase"
    )
    return windows_df.filter("phrase <> ''").distinct()


def _window_shingles(phrases_df: DataFrame) -> DataFrame:
    return (
        phrases_df.selectExpr("phrase", "split(phrase, ' ') AS words")
        .selectExpr(
            "*",
            "size(words) AS length",
            f"least(size(words), {SHINGLE_WORDS}) AS width",
        )
        .selectExpr("*", "explode(sequence(0, length - width)) AS offset")
        .selectExpr(
            "* EXCEPT (words)", "xxhash64(slice(words, offset + 1, width)) AS shingle"
        )
    )


def _document_shingles(documents: DataFrame, widths: Sequence[int]) -> DataFrame:
    def shingle_sql(width: int) -> str:
        return f"xxhash64({', '.join(f'get(words, position + {i})' for i in range(width))})"

    # posexplode_outer stops the optimizer from tokenizing each text again for an emptiness filter.
    return (
        with_doc_key(documents)
        .selectExpr("doc_key", f"{_words_sql('text')} AS words")
        .selectExpr("*", "posexplode_outer(words) AS (position, word)")
        .selectExpr(
            "*", f"explode(array({', '.join(map(shingle_sql, widths))})) AS shingle"
        )
    )


def _apply_bloom_filter(probe_df: DataFrame, build_df: DataFrame) -> DataFrame:
    """Keep rows whose ``shingle`` may be in ``build_df``, using a fixed-size Bloom filter."""
    cell_expr = f"pmod(shingle, {_BLOOM_FILTER_SIZE}) AS cell"
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(shingle, {shift}) & 63))"
        for shift in (40, 46, 52)
    )
    bloom_df = build_df.groupBy(expr(cell_expr)).agg(
        expr(f"bit_or({mask_expr}) AS bits")
    )
    joined_df = probe_df.selectExpr("*", cell_expr).join(broadcast(bloom_df), "cell")
    return joined_df.filter(f"(({mask_expr}) & ~bits) = 0").select(probe_df.columns)


def _select_prefix_shingles(
    doc_shingles_df: DataFrame, window_shingles_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Select each phrase's rarest shingle. Drop phrases with a shingle absent from the corpus."""
    uses_df = window_shingles_df.groupBy("shingle").agg(expr("count(*) AS uses"))
    frequency = expr("count(*) AS frequency")
    if use_broadcast:
        counts_df = (
            doc_shingles_df.join(broadcast(uses_df), "shingle")
            .groupBy("shingle", "uses")
            .agg(frequency)
        )
    else:
        counts_df = (
            _apply_bloom_filter(doc_shingles_df, window_shingles_df)
            .groupBy("shingle")
            .agg(frequency)
            .join(uses_df, "shingle")
        )
    joined_df = join_materialized(
        window_shingles_df,
        materialize(counts_df),
        ["shingle"],
        spread_by="phrase",
        how="left",
    )
    rarest_df = first_per_key(
        joined_df, ["phrase"], "frequency NULLS FIRST, uses, offset"
    )
    return rarest_df.filter("frequency > 0").select(
        "shingle", "offset", "length", "phrase"
    )


def _find_candidates(
    doc_shingles_df: DataFrame,
    prefixes_df: DataFrame,
    window_words: int,
    use_broadcast: bool,
) -> DataFrame:
    """Find prefix matches. ``position`` indexes ``words``, which omits the first ``skipped`` words."""
    if use_broadcast:
        return doc_shingles_df.selectExpr("*", "0 AS skipped").join(
            broadcast(prefixes_df), "shingle"
        )
    prefixes_df = materialize(prefixes_df)
    excerpts_df = materialize(
        _apply_bloom_filter(doc_shingles_df, prefixes_df)
        .selectExpr("*", f"greatest(position - {window_words - 1}, 0) AS skipped")
        .selectExpr(
            "doc_key",
            "shingle",
            "skipped",
            f"slice(words, skipped + 1, position - skipped + {window_words}) AS words",
            "position - skipped AS position",
        )
        .distinct()
    )
    return salted_join(
        excerpts_df, prefixes_df, ["shingle"], spread_by="doc_key, skipped"
    )


def _find_occurrences(
    documents: DataFrame, phrases_df: DataFrame, window_words: int, use_broadcast: bool
) -> DataFrame:
    """Return ``(doc_key, start, end, phrase)`` per match. Broadcast phrases if ``use_broadcast``."""
    window_shingles_df = materialize(_window_shingles(phrases_df))
    widths = [
        row.width for row in window_shingles_df.select("width").distinct().collect()
    ]
    doc_shingles_df = _document_shingles(documents, widths or [SHINGLE_WORDS])
    return (
        _find_candidates(
            doc_shingles_df,
            _select_prefix_shingles(doc_shingles_df, window_shingles_df, use_broadcast),
            window_words,
            use_broadcast,
        )
        .filter(
            "CASE WHEN position >= offset AND position - offset + length <= size(words) "
            "THEN array_join(slice(words, position - offset + 1, length), ' ') = phrase END"
        )
        .selectExpr("*", "skipped + position - offset AS start")
        .selectExpr("doc_key", "start", "start + length AS end", "phrase")
    )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return ``(doc_key, n_hit, item_ids)`` for each document that contains a benchmark window.

    ``n_hit`` counts the words covered by any match. Windows are broadcast if their estimated size
    is at most ``broadcast_bytes``; the result is the same either way. Null and empty texts have no
    words, and long texts are not truncated. Duplicate items count once. An item with a null id
    contributes to ``n_hit`` but is omitted from ``item_ids``.
    """
    windows_df = materialize(build_benchmark_windows(benchmark, window_words))
    use_broadcast = estimate_size_bytes(windows_df) <= broadcast_bytes
    matches_df = materialize(
        _find_occurrences(
            documents,
            windows_df.select("phrase").distinct(),
            window_words,
            use_broadcast,
        )
    )
    covered_words_expr = (
        "aggregate(sort_array(spans), named_struct('words', 0, 'reach', 0), (seen, s) -> "
        "named_struct('words', seen.words + greatest(s.end - greatest(s.start, seen.reach), 0), "
        "'reach', greatest(seen.reach, s.end))).words"
    )
    hits_df = materialize(
        matches_df.groupBy("doc_key")
        .agg(
            expr("collect_set(struct(start, end)) spans"),
            expr("collect_set(phrase) phrases"),
        )
        .selectExpr("doc_key", f"bigint({covered_words_expr}) AS n_hit", "phrases")
        .selectExpr("doc_key", "n_hit", "explode(phrases) AS phrase")
    )
    return materialize(
        join_materialized(hits_df, windows_df, ["phrase"], spread_by="doc_key")
        .groupBy("doc_key", "n_hit")
        .agg(expr("sort_array(collect_set(item_id)) AS item_ids"))
    )


def build_contamination_report(
    documents: DataFrame, findings_df: DataFrame
) -> DataFrame:
    """Report counts, an item digest and a contamination flag for every input row.

    Duplicate rows and rows with null or duplicate ids are preserved.
    """
    word_counts_df = with_doc_key(documents).selectExpr(
        "doc_key", f"bigint(regexp_count(text, {_MIXED_CASE_WORD_PATTERN})) AS n_words"
    )
    return join_findings(word_counts_df, findings_df).selectExpr(
        "doc_key.doc_id",
        "n_words",
        "nvl(n_hit, 0) AS n_hit",
        "bigint(nvl(array_size(item_ids), 0)) AS n_items",
        "sha2(concat_ws(',', item_ids), 256) AS items_sha256",
        "n_hit IS NOT NULL AS contaminated",
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows that contain a benchmark window. All columns and rows with null text are kept."""
    findings_df = find_contamination(documents, benchmark).select("doc_key")
    return join_findings(with_doc_key(documents), findings_df, "left_anti").select(
        "original.*"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words covered by benchmark passages and the matching items for each document."""
    documents = read_corpus(spark, data_dir)
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return build_contamination_report(
        documents, find_contamination(documents, benchmark)
    )
