"""Tests for PII detection and masking. All addresses and numbers here are synthetic."""

import random
import re
from hashlib import sha256

import pytest

from platerank.llm.personal_data import (
    SEED_DETECTORS,
    find_personal_data,
    mask_personal_data,
    personal_data_spans,
)
from platerank.llm.spans import build_span_report
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    random_text,
    read_stored_rows,
)

BASE_COLUMNS = ("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256")


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value):
    luhn_terms = (
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(value)))
    )
    return 12 <= len(extract_digits(value)) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: all(int(n) <= 255 for n in value.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def build_report(spark, rows, **options):
    return build_span_report(
        find_personal_data(documents(spark, rows), **options), SEED_DETECTORS
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        brute_force(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    result = personal_data_spans(spark, sample_dir)
    assert_rows_equal(result.select(*BASE_COLUMNS), expected)
    assert result.filter("n_added > 0").isEmpty()


def test_edge_cases_and_fuzzed_input_match_brute_force(spark):
    rng = random.Random(1)
    parts = [
        *"@.+- _()é😀\na7",
        "a@b.c",
        "1.2.3.4",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+49 30",
    ]
    rows = [(i, "".join(rng.choices(parts, k=25))) for i in range(600)]
    rows += [(700, "a@b.c_d@e.f"), (701, "1 " * 30_000), (702, "a@b" + ".c" * 30_000)]
    rows += [
        (703, "ann@example.org é " * 10_000),
        *edge_case_rows("é ann@example.org, 10.0.0.1"),
    ]
    assert_rows_equal(
        build_report(spark, rows).select(*BASE_COLUMNS),
        [brute_force(*row) for row in rows],
    )


def contexts():
    """Return rows that require two bootstrapping passes.

    The context "call me on" is learned from valid phone numbers. The local numbers it
    matches are then used to learn the context "landline:".
    """
    texts = [
        f"{random_text(i, 5)} call me on +1 202 555 {i:04} {random_text(-i, 5)}"
        for i in range(200)
    ]
    texts += [
        f"{prefix} 555 01{i:02} 9"
        for i in range(30)
        for prefix in ("Call me on", "landline:")
    ]
    texts += [f"order number {700_000 + i}" for i in range(30)]
    probe_rows = [
        (1, "so call me on 555-0199."),
        (2, "landline: 555 7777"),
        (3, "order number 555 8888"),
    ]
    return [*enumerate(texts, 100), *probe_rows]


def test_learned_contexts_detect_unseen_identifiers(spark, too_large_to_broadcast):
    result = (
        build_report(spark, contexts())
        .filter("doc_id < 100")
        .select("doc_id", "n_phone", "spans")
    )
    assert_rows_equal(
        result, [(1, 0, "phone_like:14:22"), (2, 0, "phone_like:10:18"), (3, 0, "")]
    )


def test_learning_context_from_discovered_identifiers_requires_second_pass(spark):
    result = (
        build_report(spark, contexts(), passes=1)
        .filter("doc_id < 3")
        .select("doc_id", "n_added")
    )
    assert_rows_equal(result, [(1, 1), (2, 0)])


def test_bootstrapping_converges_on_long_context_chain(spark):
    """Each prefix shares 75% of its numbers with the previous prefix, or with the seeds."""
    numbers = [f"+1 202 555 {i:04}" for i in range(900)] + [
        f"555 {i:04}" for i in range(1500)
    ]
    prefixes = ["phone", "call", "dial", "ring", "fax"]
    rows = [
        (300 * step + offset, f"{prefix} {number}")
        for step, prefix in enumerate(prefixes)
        for offset, number in enumerate(numbers[300 * step :][:1200])
    ]
    undetected_df = build_report(spark, rows).filter("spans = ''")
    assert undetected_df.count() == 0
    assert not build_report(spark, rows, passes=4).filter("spans = ''").isEmpty()


def test_no_context_is_learned_from_duplicates_of_one_seed(spark):
    rows = [
        *((i, "write to ann@example.org") for i in range(100)),
        (100, "write to AB12345"),
    ]
    assert build_report(spark, rows).filter("n_added > 0").isEmpty()


def test_masking_replaces_spans_and_preserves_other_data(spark):
    expected_by_text = {
        "😀 ann@example.org,\ufeff10.0.0.1\ufeff!": "😀 [email],\ufeff[ip]\ufeff!",
        "x 10.0.0.1@example.org y": "x [email] y",
        "ann@example.org é " * 10_000: "[email] é " * 10_000,
        "nothing 12 here": "nothing 12 here",
        "": "",
        None: None,
    }
    df = documents(spark, [(None, text) for text in expected_by_text] * 2)
    result = mask_personal_data(df)
    assert result.columns == df.columns
    assert_rows_equal(
        result.select("text", "spans"),
        [(text, "other") for text in expected_by_text.values()] * 2,
    )


def test_empty_input_returns_no_rows(spark):
    assert build_report(spark, []).isEmpty()


def test_rejects_zero_passes(spark):
    with pytest.raises(ValueError):
        build_report(spark, [], passes=0)
