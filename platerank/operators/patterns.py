"""Case-insensitive substring matching against many patterns at once.

In a pattern, ``_`` matches any single character and ``%`` any sequence; everything else is literal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, explode, expr, lit, lower, when

from platerank.functions.text import char_ngrams
from platerank.operators.skew import salted_join
from platerank.sources.scratch import materialize

# Up to this many patterns are inlined into the scan; larger sets use an index of anchor n-grams.
MAX_INLINE_PATTERNS = 64

_ANCHOR_LENGTH = 3
_TEXTS_PER_TASK = 10_000


def match_patterns(
    df: DataFrame,
    text_sql: str,
    patterns: DataFrame,
    *,
    row_key: str,
    max_inline: int = MAX_INLINE_PATTERNS,
) -> DataFrame:
    """Return one row per input row and ``pattern`` found in the SQL expression ``text_sql``.

    ``patterns`` must have distinct, non-empty values. Every row is also emitted once with the
    pattern '', which means no filter and is the only pattern that a null text matches.
    """
    inline_patterns = sorted(row.pattern for row in patterns.take(max_inline + 1))
    if len(inline_patterns) <= max_inline:
        return (
            with_pattern_hits(df, text_sql, inline_patterns)
            .selectExpr(*df.columns, "explode(concat(array(''), hits)) AS pattern")
            .filter("pattern IS NOT NULL")
        )
    texts = materialize(df.selectExpr("*", f"lower({text_sql}) AS _text"))
    hits = _match_by_anchor(texts.select("_text").distinct(), patterns)
    matches = salted_join(texts, hits, ["_text"], spread_by=row_key)
    return texts.selectExpr("*", "'' AS pattern").unionByName(matches).drop("_text")


def match_scoped_patterns(
    df: DataFrame,
    text_sql: str,
    patterns: DataFrame,
    scope: Sequence[str],
    *,
    row_key: str,
) -> DataFrame:
    """Like ``match_patterns``, but test each row only against patterns with the same ``scope``.

    ``patterns`` must have distinct rows. The pattern '' is matched only if explicitly included.
    """
    scope = list(scope)
    texts = materialize(df.selectExpr("*", f"lower({text_sql}) AS _text"))
    large_scopes = materialize(
        patterns.groupBy(scope).count().filter(f"count > {MAX_INLINE_PATTERNS}")
    )
    patterns_with_counts = materialize(
        salted_join(patterns, large_scopes, scope, spread_by="pattern", how="left")
    )
    use_anchor = "count IS NOT NULL AND pattern <> ''"

    direct_patterns = patterns_with_counts.filter(f"NOT ({use_anchor})").drop("count")
    candidates = salted_join(texts, direct_patterns, scope, spread_by=row_key)
    matches = candidates.filter(f"pattern = '' OR {_pattern_match_sql('pattern')}")
    if not large_scopes.isEmpty():
        large_scope_texts = salted_join(
            texts, large_scopes, scope, spread_by=row_key
        ).select(*scope, "_text")
        hits = _match_by_anchor(
            large_scope_texts.distinct(), patterns_with_counts.filter(use_anchor), scope
        )
        anchor_matches = salted_join(texts, hits, [*scope, "_text"], spread_by=row_key)
        matches = matches.unionByName(anchor_matches)
    return matches.drop("_text")


def with_pattern_hits(
    df: DataFrame, text_sql: str, patterns: Sequence[str]
) -> DataFrame:
    """Add a ``hits`` array for a short ``patterns`` list: each pattern in order, or null if absent."""
    # Pass patterns as literals, never as interpolated SQL. The optimizer constant-folds them.
    prepared_df = df.withColumns(
        {"_text": lower(expr(text_sql)), "_all": lit(list(patterns))}
    )
    pattern_refs = (f"_all[{i}]" for i in range(len(patterns)))
    hits_sql = ", ".join(
        f"if({_pattern_match_sql(pattern)}, {pattern}, NULL)"
        for pattern in pattern_refs
    )
    return prepared_df.selectExpr(
        *df.columns, f"CAST(array({hits_sql}) AS array<string>) AS hits"
    )


def _pattern_match_sql(pattern: str) -> str:
    """Return a SQL predicate for whether ``pattern`` occurs in the lowercase column ``_text``.

    Patterns are user input, and ``LIKE`` backtracks catastrophically on ones like '%_%_%_%_%_%_x'.
    Atomic groups commit each ``%``-delimited segment to its first match, with the same result.
    """
    escaped = rf"regexp_replace(lower({pattern}), r'[\p{{Punct}}&&[^%_]]', r'\\$0')"
    regex_body = f"replace(replace({escaped}, '_', '.'), '%', ')(?>.*?')"
    return rf"""if({pattern} RLIKE '[%_]',
                   _text RLIKE concat(r'(?s)\A(?>.*?', {regex_body}, ')'),
                   contains(_text, lower({pattern})))"""


def _match_by_anchor(
    texts: DataFrame, patterns: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Test each pattern only against texts that contain its rarest literal n-gram (its anchor)."""
    ngrams = [char_ngrams("_text", length) for length in range(1, _ANCHOR_LENGTH + 1)]
    ngram_index = materialize(
        texts.withColumn("anchor", explode(concat(lit([""]), *ngrams)))
    )
    literals = patterns.selectExpr(
        "*", "explode(split(lower(pattern), '[%_]')) AS literal"
    )
    anchors = when(F.length("literal") < _ANCHOR_LENGTH, array("literal")).otherwise(
        char_ngrams("literal", _ANCHOR_LENGTH)
    )
    candidate_anchors = literals.select(
        *scope, "pattern", explode(anchors).alias("anchor")
    )
    anchor_counts = ngram_index.groupBy("anchor").count()
    rarest_anchors = (
        salted_join(
            candidate_anchors,
            anchor_counts,
            ["anchor"],
            spread_by="pattern",
            how="left",
        )
        .groupBy(*scope, "pattern")
        .agg(expr("min(struct(coalesce(count, 0), anchor)).anchor AS anchor"))
    )
    join_keys = [*scope, "anchor"]
    return (
        salted_join(
            ngram_index,
            rarest_anchors,
            join_keys,
            spread_by="_text",
            rows_per_task=_TEXTS_PER_TASK,
        )
        .filter(_pattern_match_sql("pattern"))
        .select(*scope, "_text", "pattern")
    )
