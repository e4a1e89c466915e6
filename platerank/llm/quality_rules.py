"""Rule-based quality filtering, with results stored as per-document metrics and a failure bitmask.

Each text is scanned once, and each rule sets one bit on failure. A policy is a mask over those bits,
so applying a new policy or measuring a rule's impact needs only the stored results, not the texts.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from platerank.llm.expressions import let, regex_literal
from platerank.llm.tables import with_doc_key, read_corpus, materialize

_WORD_CHAR_PATTERN = regex_literal(r"[^\x20\x09-\x0D]")
_WINDOW_WORDS = 5
# Common English insults.
_INSULT_PATTERN = (
    "disgusting|dumb|idiot|imbecile|loser|moron|pathetic|scum|stupid|worthless"
)


def _count_matches_sql(pattern: str) -> str:
    return f"regexp_count(text, {regex_literal(pattern)})"


def _words_sql() -> str:
    # Normalize whitespace first: splitting on a single literal character avoids the regex engine.
    normalized_sql = "text"
    for code_point in range(0x09, 0x0E):
        normalized_sql = f"replace({normalized_sql}, char({code_point}), ' ')"
    return f"array_remove(split({normalized_sql}, ' '), '')"


def _windows_sql() -> str:
    """Build SQL for the space-joined 5-grams of ``words``. The lookahead lets matches overlap."""
    window_pattern = " ".join(["[^ ]++"] * _WINDOW_WORDS)
    return f"regexp_extract_all(concat(' ', array_join(words, ' ')), ' (?=({window_pattern}))', 1)"


def _count_repeated_words_sql() -> str:
    # Append each window's index as a suffix, since strings sort much faster than structs.
    covered_words_sql = let(
        f"aggregate(transform(starts, (start, i) -> least({_WINDOW_WORDS}, "
        "get(starts, i + 1) - start)), 0, (a, b) -> a + b)",
        placed="sort_array(transform(windows, (phrase, i) -> concat(phrase, ' ', string(i))))",
        phrases=f"transform(placed, one -> substring_index(one, ' ', {_WINDOW_WORDS}))",
        repeats="filter(placed, (one, i) -> phrases[i] = get(phrases, i - 1) "
        "OR phrases[i] = get(phrases, i + 1))",
        starts="sort_array(transform(repeats, one -> int(substring_index(one, ' ', -1))))",
    )
    return f"if(size(array_distinct(windows)) = size(windows), 0, {covered_words_sql})"


def _count_insults_sql() -> str:
    # A lookahead on the first letter rejects most positions cheaply.
    initials = "".join(sorted({word[0] for word in _INSULT_PATTERN.split("|")}))
    return _count_matches_sql(
        f"(?=[{initials}{initials.upper()}])(?i)(?<![a-z])(?:{_INSULT_PATTERN})s?(?![a-z])"
    )


# SQL expressions over ``text`` and its ``words``, ``windows``, ``chars`` and non-blank ``lines``.
QUALITY_METRICS = {
    "n_words": "size(words)",
    "word_chars": "length(chars)",
    "n_symbols": _count_matches_sql("[#*$%&|<>]"),
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    "n_repeat_words": _count_repeated_words_sql(),
    "n_lines": "size(lines)",
    "n_letters": r"length(regexp_replace(chars, r'[^\p{L}\p{M}]+', ''))",
    "n_capitals": _count_matches_sql(r"\p{Lu}"),
    "n_garbled": _count_matches_sql(r"[\x00-\x08\x0E-\x1F\uFFFD]"),
    "n_insults": _count_insults_sql(),
}

# Failure condition per rule. A rule's position is its bit in stored results, so append new rules.
RULES = {
    "too_few_words": "n_words < 10",
    "repeated_passages": "100 * n_repeat_words > 20 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars NOT BETWEEN 2 * n_words AND 15 * n_words",
    "few_letters": "4 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "garbled": "100 * n_garbled > word_chars",
    "short": "n_words < 50",
    "insults": "n_insults > 0",
}
RULE_BITS = {name: 1 << index for index, name in enumerate(RULES)}


class QualityPolicy(NamedTuple):
    """A versioned set of rules that reject a document. Other rules are recorded, not enforced."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of the enforced rules."""
        return sum(RULE_BITS[name] for name in set(self.rules))


BASE_POLICY = QualityPolicy("base-1", ("too_few_words", "repeated_passages"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "repeated_lines",
        "symbols",
        "word_length",
        "few_letters",
        "shouting",
        "garbled",
    ),
)
STRICT_POLICY = QualityPolicy("strict-1", (*STANDARD_POLICY.rules, "short", "insults"))


def _with_rule_results(documents: DataFrame) -> DataFrame:
    metrics_sql = ", ".join(
        f"bigint({sql}) AS {name}" for name, sql in QUALITY_METRICS.items()
    )
    lines_sql = rf"filter(split(text, '\n'), line -> line RLIKE {_WORD_CHAR_PATTERN})"
    failure_bits_sql = " | ".join(
        f"if({condition}, {RULE_BITS[name]}L, 0L)" for name, condition in RULES.items()
    )
    # Keep per-word work out of SQL lambdas, which are interpreted rather than code-generated.
    # The generator blocks predicate pushdown, which would recompute the metrics for each rule.
    return (
        with_doc_key(documents)
        .selectExpr("*", f"{_words_sql()} AS words")
        .selectExpr(
            "*", f"{_windows_sql()} AS windows", "array_join(words, '') AS chars"
        )
        .selectExpr(
            "original",
            f"inline(array({let(f'struct({metrics_sql})', lines=lines_sql)}))",
        )
        .selectExpr("*", f"{failure_bits_sql} AS failure_bits")
    )


def evaluate_rules(documents: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and ``failure_bits`` for each row, without a shuffle.

    Each row is evaluated independently on its full text, so null ids, duplicate rows and extra
    columns do not affect the result. All metrics are 0 for a null or empty text.
    """
    rule_results = _with_rule_results(documents.select("doc_id", "text"))
    return rule_results.select("original.doc_id", *QUALITY_METRICS, "failure_bits")


def apply_policy(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add ``kept`` (whether the row passes the policy) and ``policy`` (the policy version)."""
    passes_policy = expr(f"(failure_bits & {policy.mask}) = 0")
    return rule_results.withColumns(
        {"kept": passes_policy, "policy": lit(policy.version)}
    )


def compute_rule_ablations(
    rule_results: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return each rule's failure count and the effect of toggling only that rule.

    ``n_decided`` and ``words_decided`` count the documents and words that would be recovered by
    disabling an enforced rule, or dropped by enabling an unenforced one. ``implied_bits`` is the
    bitmask of rules failed by every document that fails this one. Empty input yields no rows.
    """
    rule_entries_sql = ", ".join(f"'{name}', {bit}L" for name, bit in RULE_BITS.items())
    fails_rule = "(failure_bits & bit) <> 0"
    is_only_failure = f"(failure_bits & ({policy.mask} | bit)) = bit"
    return (
        rule_results.groupBy("failure_bits")
        .agg(expr("count(*) AS documents"), expr("sum(n_words) AS words"))
        .selectExpr("*", f"explode(map({rule_entries_sql})) AS (rule, bit)")
        .groupBy("rule", "bit", expr(f"(bit & {policy.mask}) <> 0 AS enforced"))
        .agg(
            expr(f"sum(if({fails_rule}, documents, 0)) AS n_failing"),
            expr(f"sum(if({is_only_failure}, documents, 0)) AS n_decided"),
            expr(f"sum(if({is_only_failure}, words, 0)) AS words_decided"),
            expr(f"bit_and(failure_bits) FILTER (WHERE {fails_rule}) AS implied_bits"),
        )
    )


def filter_by_policy(
    documents: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, with all columns. Null and empty texts are dropped."""
    return (
        apply_policy(_with_rule_results(documents), policy)
        .filter("kept")
        .select("original.*")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the rule results for all documents and apply the base and standard policies."""
    rule_results = materialize(evaluate_rules(read_corpus(spark, data_dir)))
    policy_results = apply_policy(rule_results).selectExpr(
        "*", f"(failure_bits & {BASE_POLICY.mask}) <> 0 base_failed"
    )
    leading_columns = ["doc_id", *list(QUALITY_METRICS)[:5], "base_failed", "kept"]
    return policy_results.select(
        *leading_columns,
        *(name for name in policy_results.columns if name not in leading_columns),
    )
