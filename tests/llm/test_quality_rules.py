"""Tests for rule-based quality filtering. The low-quality texts here are synthetic."""

import random
import re
from collections import Counter

from platerank.llm.quality_rules import (
    BASE_POLICY,
    RULE_BITS,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    filter_by_policy,
    quality_verdicts,
    evaluate_rules,
)
from platerank.llm.tables import materialize
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

CLEAN_TEXT = random_text(1, 80)
FAILING_TEXTS = {
    "repeated_passages": f"{CLEAN_TEXT} {CLEAN_TEXT[:120]}",
    "repeated_lines": f"{CLEAN_TEXT}\nmenu\nmenu\nmenu\nmenu",
    "symbols": CLEAN_TEXT.replace(" ", "# ", 20),
    "word_length": CLEAN_TEXT.replace(" ", "x" * 20 + " "),
    "few_letters": " ".join(map(str, range(1000, 1080))),
    "shouting": CLEAN_TEXT.upper(),
    "garbled": CLEAN_TEXT.replace(" ", "\ufffd ", 10),
    "short": random_text(1, 20),
    "insults": f"{CLEAN_TEXT} you Idiot!",
}


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_sample_corpus_matches_brute_force_and_quality_labels(spark, sample_dir):
    rows = [
        brute_force(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result = quality_verdicts(spark, sample_dir)
    assert tuple(result.columns[:8]) == (*BASE_COLUMNS, "base_failed", "kept")
    expected = [(*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in rows]
    assert_rows_equal(result.select(*BASE_COLUMNS, "base_failed"), expected)
    assert result.filter("base_failed AND kept").isEmpty()

    kept_by_id = dict(result.select("doc_id", "kept").collect())
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    assert sum(
        kept_by_id[doc_id] == quality for doc_id, quality in labels
    ) > 0.97 * len(labels)


def test_edge_cases_and_fuzzed_input_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "b\n", "😀#\t", "\xa0", "\r\n", "\x0b"]
    rows = [
        (i, "".join(rng.choices(parts, k=i % 60))) for i in range(400)
    ] + edge_case_rows("a b " * 9)
    metrics_df = evaluate_rules(documents(spark, rows))
    assert_rows_equal(
        metrics_df.select(*BASE_COLUMNS), [brute_force(*row) for row in rows]
    )


def test_ngram_counts_handle_words_resembling_delimiters_or_positions(spark):
    rng = random.Random(2)
    words = ["a", "a,", ",", "{a", "a}", "}", "a\x01", "a}\x00", "1", "10", "null"]
    rows = [
        (i, " ".join(rng.choices(rng.sample(words, 3), k=i % 90))) for i in range(600)
    ]
    conflicting_df = documents(spark, rows).selectExpr(
        "*", "1 AS windows", "2 AS chars"
    )
    assert_rows_equal(
        evaluate_rules(conflicting_df).select(*BASE_COLUMNS),
        [brute_force(*row) for row in rows],
    )
    assert filter_by_policy(conflicting_df).dtypes == conflicting_df.dtypes


def test_insults_match_whole_words_case_insensitively(spark):
    rows = [
        (4, "IDIOTS, Dumb loser_scum"),
        (0, "closer oxymoron dumbbell Xidiot idiotSX"),
    ]
    assert (
        evaluate_rules(documents(spark, rows)).filter("doc_id <> n_insults").collect()
        == []
    )


def test_each_rule_sets_its_own_failure_bit(spark):
    rows = [
        (0, CLEAN_TEXT),
        *((RULE_BITS[rule], text) for rule, text in FAILING_TEXTS.items()),
    ]
    assert (
        evaluate_rules(documents(spark, rows))
        .filter("doc_id <> failure_bits")
        .collect()
        == []
    )


def test_ablations_match_rerunning_policy_with_rule_toggled(spark):
    texts = [
        CLEAN_TEXT,
        None,
        "A# B#",
        CLEAN_TEXT.upper().replace(" ", "# "),
        *FAILING_TEXTS.values(),
    ]
    metrics_df = materialize(evaluate_rules(documents(spark, list(enumerate(texts)))))

    def count_kept(policy):
        return apply_policy(metrics_df, policy).filter("kept").count()

    assert [
        count_kept(policy) for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
    ] == [10, 3, 1]
    toggled_policies = {
        rule: QualityPolicy("trial", tuple({*STANDARD_POLICY.rules} ^ {rule}))
        for rule in RULES
    }
    expected = [
        (rule, abs(count_kept(policy) - 3)) for rule, policy in toggled_policies.items()
    ]
    assert_rows_equal(
        compute_rule_ablations(metrics_df).select("rule", "n_decided"), expected
    )


def test_filter_preserves_columns_and_computes_metrics_once(spark, capsys):
    df = documents(spark, edge_case_rows(CLEAN_TEXT))
    filtered_df = filter_by_policy(materialize(df))
    assert filtered_df.columns == df.columns
    assert_rows_equal(filtered_df, df.filter("length(text) > 9").collect())
    filtered_df.explain()
    assert capsys.readouterr().out.count("p{Lu}") == 1


def test_empty_input_returns_no_rows(spark):
    metrics_df = evaluate_rules(documents(spark, []))
    assert metrics_df.isEmpty() and compute_rule_ablations(metrics_df).isEmpty()
