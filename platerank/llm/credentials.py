"""Detect secrets and their related credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
always reported. Weak patterns, such as a short password, a username or a URL, are too common to
report on their own, so they are reported only when a complementary part appears anywhere in the
same *scope*: a paragraph or a section of a configuration file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from platerank.functions.text import to_sql_literals
from platerank.llm.expressions import let
from platerank.llm.spans import (
    Detector,
    detect_spans_sql,
    mask_spans,
    build_span_report,
    with_spans,
)
from platerank.llm.tables import with_doc_key, read_corpus, materialize

_ASSIGN_OPERATOR = r"""["']? *+[:=] *+["']?"""
_VALUE_CHAR = r"""[^\s"',;]"""
_ASSIGNMENT_PATTERN = rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}([A-Za-z0-9+/_.=-]+)"
_IS_LONG_ASSIGNMENT = f"length(regexp_extract(found.value, {to_sql_literals(_ASSIGNMENT_PATTERN)}, 2)) >= 12"

STRONG_DETECTORS = (
    Detector("assign", _ASSIGNMENT_PATTERN, _IS_LONG_ASSIGNMENT, needs="[:=]"),
    Detector("access", "AKIA[A-Z0-9]{14,}"),
    Detector("hex", "[0-9a-f]{16,}"),
)
WEAK_DETECTORS = (
    Detector(
        "short_secret",
        rf"(?i)(?<![a-z])(?:pass(?:word|wd|phrase)?|pwd|pin|secret|token|key){_ASSIGN_OPERATOR}{_VALUE_CHAR}{{4,}}",
        f"NOT {_IS_LONG_ASSIGNMENT}",
        needs="[:=]",
    ),
    Detector("url_secret", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", needs="://"),
    Detector(
        "bare_secret",
        "[A-Za-z0-9+/_-]{20,}={0,2}",
        "found.value RLIKE '^(?=.*[a-z])(?=.*[A-Z]).*[0-9]'",
        needs="[0-9]",
    ),
    Detector(
        "account",
        r"(?i)(?<![a-z])(?:(?:user|account)(?:_?name|_?s?id)?|login|uid|(?:client|app)_?id)"
        rf"{_ASSIGN_OPERATOR}{_VALUE_CHAR}+",
        needs="[:=]",
    ),
    Detector(
        "endpoint",
        rf"(?i)(?<![a-z0-9+])(?:[a-z][a-z0-9+]*+://|(?:host|hostname|server|endpoint){_ASSIGN_OPERATOR})"
        f"{_VALUE_CHAR}+",
        needs="[:=]",
    ),
)
_SCOPE_BREAK_DETECTOR = Detector("break", r"\n[ \t\r]*+(?=\n|\[[\w .:-]++\]|---)")

IDENTIFIER_KINDS = ("access", "account")
ENDPOINT_KINDS = ("endpoint",)
# Hashes and random paths often appear next to URLs, so these kinds link only to identifiers.
UNLABELLED_SECRET_KINDS = ("hex", "bare_secret")

_IS_PARTNER = f"span.kind IN ({to_sql_literals(*IDENTIFIER_KINDS, *ENDPOINT_KINDS)})"


def find_credential_parts(documents: DataFrame) -> DataFrame:
    """Return ``(doc_key, scope, span)`` for each candidate part in documents with at least two."""
    spans_expr = let(
        f"if(size(parts) < 2, array(), concat(parts, {detect_spans_sql([_SCOPE_BREAK_DETECTOR])}))",
        parts=detect_spans_sql(STRONG_DETECTORS + WEAK_DETECTORS),
    )
    scope_expr = (
        "count_if(span.kind = 'break') OVER (PARTITION BY doc_key ORDER BY span.start)"
    )
    return (
        with_doc_key(documents)
        .selectExpr("doc_key", f"explode({spans_expr}) AS span")
        .distinct()
        .selectExpr("doc_key", f"{scope_expr} AS scope", "span")
        .filter("span.kind <> 'break'")
    )


def link_credentials(documents: DataFrame, reach: int | None = None) -> DataFrame:
    """Link secrets to identifiers or endpoints in the same scope as ``(doc_key, secret, partner)``.

    By default, each part links to the nearest complementary part on each side, at any distance.
    If ``reach`` is set, return all pairs separated by at most ``reach`` code points instead.
    """
    return (
        _link_nearest(documents)
        if reach is None
        else _link_within_distance(documents, reach)
    )


def _link_nearest(documents: DataFrame) -> DataFrame:
    """Link nearest parts with one window pass per direction, creating at most two links per part."""

    def nearest_span_sql(direction: str) -> str:
        def last_match_sql(condition: str) -> str:
            return (
                f"last(if({condition}, span, NULL), true) OVER (PARTITION BY doc_key, scope "
                f"ORDER BY span.start {direction}, span.rank {direction} ROWS UNBOUNDED PRECEDING)"
            )

        is_identifier = f"span.kind IN ({to_sql_literals(*IDENTIFIER_KINDS)})"
        is_unlabelled = f"span.kind IN ({to_sql_literals(*UNLABELLED_SECRET_KINDS)})"
        return (
            f"CASE WHEN {is_identifier} THEN {last_match_sql(f'NOT {_IS_PARTNER}')} "
            f"WHEN {_IS_PARTNER} THEN {last_match_sql(f'NOT ({_IS_PARTNER} OR {is_unlabelled})')} "
            f"WHEN {is_unlabelled} THEN {last_match_sql(is_identifier)} ELSE {last_match_sql(_IS_PARTNER)} END"
        )

    return (
        find_credential_parts(documents)
        .selectExpr(
            "doc_key",
            "span",
            f"array({nearest_span_sql('ASC')}, {nearest_span_sql('DESC')}) AS others",
        )
        .selectExpr("doc_key", "span", "explode(array_compact(others)) AS other")
        .selectExpr(
            "doc_key",
            f"if({_IS_PARTNER}, other, span) AS secret",
            f"if({_IS_PARTNER}, span, other) AS partner",
        )
        .distinct()
    )


def _link_within_distance(documents: DataFrame, reach: int) -> DataFrame:
    """Link each secret to every identifier or endpoint within ``reach`` code points.

    Uses a binned range join with bin size ``reach``. Spans of the same kind do not overlap, so the
    number of spans per bin is bounded regardless of how many the document contains.
    """
    if reach < 1:
        raise ValueError(f"reach must be at least 1, got {reach}")
    parts_df = materialize(find_credential_parts(documents))

    def assign_bins(df: DataFrame, alias: str, margin: int) -> DataFrame:
        start_expr = f"greatest(span.start - {margin}, 0)"
        end_expr = f"(span.end + {margin})"
        bin_expr = f"explode(sequence({start_expr} div {reach}, {end_expr} div {reach})) AS bin"
        return df.selectExpr("doc_key", "scope", bin_expr, f"span AS {alias}")

    secrets_df = assign_bins(parts_df.filter(f"NOT {_IS_PARTNER}"), "secret", reach)
    partners_df = assign_bins(parts_df.filter(_IS_PARTNER), "partner", 0)
    return (
        secrets_df.join(partners_df, ["doc_key", "scope", "bin"])
        .filter(
            f"partner.start <= secret.end + {reach} AND partner.end >= secret.start - {reach}"
        )
        # A pair can match in several bins. Deduplicate by keeping the bin where the overlap starts.
        .filter(f"bin = greatest(partner.start, secret.start - {reach}) div {reach}")
        .filter(
            f"partner.kind IN ({to_sql_literals(*IDENTIFIER_KINDS)}) "
            f"OR secret.kind NOT IN ({to_sql_literals(*UNLABELLED_SECRET_KINDS)})"
        )
        .select("doc_key", "secret", "partner")
    )


def find_secrets(documents: DataFrame, reach: int | None = None) -> DataFrame:
    """Return one row per input row, with strong spans in ``base`` and all spans in ``spans``.

    An assignment's span runs from its name to the end of its value. Null and empty texts have no
    spans, and long texts are not truncated. Parts link only within a single text, even when ids are
    null or duplicated. Duplicate rows get the same spans. Extra columns do not affect detection.
    """
    weak_spans_df = (
        link_credentials(documents, reach)
        .selectExpr("doc_key", "explode(array(secret, partner)) AS span")
        .filter(f"span.rank >= {len(STRONG_DETECTORS)}")
    )
    return with_spans(documents, STRONG_DETECTORS, weak_spans_df)


def mask_secrets(documents: DataFrame) -> DataFrame:
    """Replace credentials with placeholders such as ``[assign]``, keeping all rows and columns."""
    return mask_spans(find_secrets(documents))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credential spans, with counts and a digest of the strong matches."""
    return build_span_report(
        find_secrets(read_corpus(spark, data_dir)), STRONG_DETECTORS
    )
