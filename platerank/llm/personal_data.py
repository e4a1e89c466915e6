"""Personal data (PII) detection using validated regexes and contexts learned from the corpus.

Validated matches serve as seeds. Every identifier-like string is an *instance*, and its surrounding
words form its *patterns*. A pattern is trusted for a kind if most of its distinct instances are of
that kind. It then labels its remaining instances, which in turn support further patterns
(Agichtein and Gravano, "Snowball", 2000). For example, "call me on 555 0100 22" is detected because
valid phone numbers follow "call me on" elsewhere in the corpus.
"""

from __future__ import annotations

from itertools import count, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from platerank.functions.text import to_sql_literals
from platerank.llm.expressions import ascii_lower, let
from platerank.llm.spans import (
    Detector,
    detect_spans_sql,
    mask_spans,
    find_matches_sql,
    build_span_report,
    with_spans,
)
from platerank.llm.tables import (
    join_materialized,
    with_doc_key,
    read_corpus,
    materialize,
)

_DIGITS_SQL = "regexp_extract_all(found.value, '[0-9]', 0)"
_LUHN_SUM_SQL = (
    f"aggregate(transform(reverse({_DIGITS_SQL}), (digit, place) -> "
    "if(place % 2 = 0, int(digit), 2 * int(digit) - if(digit > '4', 9, 0))), 0, (a, b) -> a + b)"
)

# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# and prevent stack overflows on very long runs of letters or digits.
SEED_DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        "forall(split(found.value, '[.]'), part -> try_cast(part AS int) <= 255)",
        needs="[0-9]",
    ),
    Detector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        f"size({_DIGITS_SQL}) BETWEEN 12 AND 19 AND {_LUHN_SUM_SQL} % 10 = 0",
    ),
    Detector(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", f"size({_DIGITS_SQL}) BETWEEN 9 AND 15"
    ),
)

# Candidate identifiers: an email address, including one obfuscated with "(at)" and "(dot)"; six or
# more digits, optionally grouped; or a code of six or more characters that contains a digit.
_INSTANCE_PATTERN = (
    r"(?<![\w.%+-])(?:"
    r"[\w.%+-]++(?:@| ?[\[(]at[\])] ?)[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)*+"
    r"|[+(]?[0-9](?:[ ().-]{0,2}[0-9]){5,}+\w*+"
    r"|(?=[\w-]{6})[A-Za-z_-]*+[0-9][\w-]*+)"
)
_INSTANCE_PREFILTER = r"[0-9@\[(]"
_CONTEXT_CHARS = 64

# Confidence decays with each hop from the seeds, so this threshold also limits semantic drift.
MIN_CONFIDENCE = 0.6
_WILSON_Z = 1.96
# An instance's contribution to a pattern's support. Decimal sums are independent of row order.
_WEIGHT_SQL = "CAST(confidence AS decimal(7, 6))"


def find_mentions(documents: DataFrame) -> DataFrame:
    """Return each candidate identifier's offsets, ``instance``, ``patterns`` and ``seed`` rank."""
    patterns_sql = let(
        "array_compact(array(concat(get(lead, 0), ' _'), "
        "concat(get(lead, 1), ' ', get(lead, 0), ' _'), "
        "concat(get(lead, 0), ' _ ', get(tail, 0)), "
        "concat('_ ', get(tail, 0), ' ', get(tail, 1))))",
        lead=f"reverse({_context_words_sql(f'right(before, {_CONTEXT_CHARS})')})",
        tail=_context_words_sql(f"left(after, {_CONTEXT_CHARS})"),
    )
    return (
        with_doc_key(documents)
        .selectExpr(
            "doc_key",
            f"inline({find_matches_sql(_INSTANCE_PATTERN, _INSTANCE_PREFILTER)})",
        )
        .withColumnRenamed("value", "text")
        .selectExpr(
            "doc_key",
            "start",
            "end",
            "xxhash64(text) AS instance",
            f"get({detect_spans_sql(SEED_DETECTORS)}, 0).rank AS seed",
            f"{patterns_sql} AS patterns",
        )
    )


def _context_words_sql(text_sql: str) -> str:
    return rf"regexp_extract_all({ascii_lower(text_sql)}, r'\S+', 0)"


def select_trusted_patterns(edges: DataFrame, min_confidence: float) -> DataFrame:
    """Return ``(pattern, rank, confidence)`` for the patterns that meet ``min_confidence``.

    Each edge carries its instance's rank and confidence. A pattern's confidence is the Wilson lower
    bound on the fraction of its instances that belong to its best-supported kind, so a few chance
    matches are not enough.
    """
    support_sql = ", ".join(
        f"sum(if(rank = {rank}, {_WEIGHT_SQL}, 0))"
        for rank in range(len(SEED_DETECTORS))
    )
    margin_sql = f"{_WILSON_Z} * sqrt(hits * (n - hits) / n + {_WILSON_Z**2 / 4})"
    return (
        edges.groupBy("pattern")
        .agg(expr("count(*) AS n"), expr(f"array({support_sql}) AS support"))
        .selectExpr("*", "double(array_max(support)) AS hits")
        .selectExpr(
            "pattern",
            "int(array_position(support, array_max(support))) - 1 AS rank",
            f"(hits + {_WILSON_Z**2 / 2} - {margin_sql}) / (n + {_WILSON_Z**2}) AS confidence",
        )
        .filter(f"confidence >= {min_confidence}")
    )


def _fingerprint(discovered: DataFrame) -> tuple:
    """Return the row count and a checksum of the state that the next pass depends on."""
    checksum_sql = (
        f"sum(CAST(xxhash64(instance, rank, {_WEIGHT_SQL}) AS decimal(38, 0)))"
    )
    return tuple(discovered.selectExpr("count(*)", f"nvl({checksum_sql}, 0)").first())


def discover_instances(
    mentions: DataFrame, min_confidence: float, passes: int | None
) -> DataFrame:
    """Return ``(instance, rank, confidence)`` for non-seed instances matched by trusted patterns.

    Patterns and instances are scored alternately until the instances, their kinds and their
    confidences all converge, or for at most ``passes`` passes if given. A pass that adds no
    instances may still raise confidences, allowing a later pass to trust another pattern.
    """
    edges = materialize(
        mentions.selectExpr(
            "instance", "seed", "explode(patterns) AS pattern"
        ).distinct()
    )
    unlabelled_edges = edges.filter("seed IS NULL")
    scored_edges = edges.selectExpr("pattern", "seed AS rank", "1D AS confidence")
    # An instance can change kind, so track all previous states to detect multi-pass cycles.
    seen_states = {(0, 0)}
    for _ in islice(count(), passes):
        patterns = materialize(select_trusted_patterns(scored_edges, min_confidence))
        discovered = materialize(
            join_materialized(
                unlabelled_edges, patterns, ["pattern"], spread_by="instance"
            )
            .groupBy("instance")
            .agg(expr("max(struct(confidence, rank)) AS best"))
            .select("instance", "best.*")
        )
        if (state := _fingerprint(discovered)) in seen_states:
            break
        seen_states.add(state)
        scored_edges = join_materialized(
            edges, discovered, ["instance"], spread_by="pattern", how="left"
        ).selectExpr(
            "pattern", "nvl(seed, rank) AS rank", "nvl(confidence, 1) AS confidence"
        )
    return discovered


def find_personal_data(
    documents: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    passes: int | None = None,
) -> DataFrame:
    """Return one row per input row, with validated spans in ``base`` and all spans in ``spans``.

    A discovered identifier is tagged wherever it occurs, with a kind such as ``phone_like``. Ties
    go to the kind listed later in ``SEED_DETECTORS``. Null and empty texts have no spans, and long
    texts are never truncated. Duplicate rows get the same spans and, like duplicate texts, count
    once as evidence. Null ids and extra columns do not affect detection.
    """
    if passes is not None and passes < 1:
        raise ValueError(f"passes must be at least 1, got {passes}")
    mentions = materialize(find_mentions(documents))
    discovered = discover_instances(mentions, min_confidence, passes)
    kinds_sql = to_sql_literals(
        *(f"{detector.kind}_like" for detector in SEED_DETECTORS)
    )
    discovered_spans = join_materialized(
        mentions, discovered, ["instance"], spread_by="doc_key"
    ).selectExpr(
        "doc_key",
        f"struct(start, rank + {len(SEED_DETECTORS)} AS rank, end, array({kinds_sql})[rank] AS kind) AS span",
    )
    return with_spans(documents, SEED_DETECTORS, discovered_spans)


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """Replace personal data with placeholders such as ``[email]``, keeping all rows and columns."""
    return mask_spans(find_personal_data(documents))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the personal data in each document, with counts and a digest of the validated spans."""
    return build_span_report(
        find_personal_data(read_corpus(spark, data_dir)), SEED_DETECTORS
    )
