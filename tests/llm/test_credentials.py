"""Tests for secret scanning. All credentials in this file are fake."""

import random
import re
from hashlib import sha256

from platerank.llm.credentials import (
    STRONG_DETECTORS,
    find_secrets,
    link_credentials,
    mask_secrets,
    secret_spans,
)
from platerank.llm.spans import build_span_report
from tests.llm.corpus import (
    assert_rows_equal,
    edge_case_rows,
    documents,
    read_stored_rows,
)

BASE_COLUMNS = ("doc_id", "n_assign", "n_access", "n_hex", "base_sha256")
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
BARE_SECRET = "madeUp/Secret0" * 3

# Maps each kind of secret to (regex, capture group to measure, minimum length of that group).
REFERENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def brute_force(doc_id, text):
    spans = sorted(
        (match.start(), rank, match.end(), kind)
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = (sum(span[3] == kind for span in spans) for kind in REFERENCE_RULES)
    return doc_id, *counts, sha256(serialized_spans.encode()).hexdigest()


def build_report(spark, rows):
    return build_span_report(find_secrets(documents(spark, rows)), STRONG_DETECTORS)


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = [
        brute_force(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_rows_equal(secret_spans(spark, sample_dir).select(*BASE_COLUMNS), expected)


def test_edge_cases_and_random_fragments_match_brute_force(
    spark, too_large_to_broadcast
):
    rng = random.Random(1)
    fragments = [
        *"=: \"'\né😀",
        "Token",
        "API_key=",
        "ſecret=",
        "passwd: ",
        "AKIA",
        "QWERTY123",
        "00ff11aa",
    ]
    rows = [(i, "".join(rng.choices(fragments, k=30))) for i in range(600)]
    rows += [
        (700, "a" * 200_000),
        (701, "user=a pwd=abcd " * 3000),
        *edge_case_rows(f"token={'ab' * 9}"),
    ]
    assert_rows_equal(
        build_report(spark, rows).select(*BASE_COLUMNS),
        [brute_force(*row) for row in rows],
    )


def test_weak_matches_are_masked_only_with_a_partner_in_the_same_scope(spark):
    linked_cases = {
        "user = ann\npwd = hunter2": "[account]\n[short_secret]",
        "é host: db.example.org; password: hunter2": "é [endpoint]; [short_secret]",
        f"{ACCESS_KEY} and {BARE_SECRET}": "[access] and [bare_secret]",
        "see postgres://ann:hunter2@db.example.org/x now": "see [endpoint] now",
        "login: ann, token = abcdefghijklmnop": "[account], [assign]",
        f"user = ann {'far ' * 60} pwd = hunter2": f"[account] {'far ' * 60} [short_secret]",
    }
    unlinked_cases = [
        "pwd = hunter2",
        BARE_SECRET,
        "user = ann, host = db.example.org",
        "user = ann\n\npwd = hunter2",
        "user = ann\n[other]\npwd = hunter2",
        f"https://example.org/ {BARE_SECRET}",
        None,
    ]
    result = mask_secrets(
        documents(spark, [(1, text) for text in (*linked_cases, *unlinked_cases)])
    )
    assert_rows_equal(
        result.select("text"),
        [(text,) for text in (*linked_cases.values(), *unlinked_cases)],
    )


def test_matches_in_the_same_scope_are_linked_at_any_distance(spark):
    filler = "\nretries = 3" * 500 + "\n"
    # Maps fake config file fragments to their expected masked output.
    cases = {
        ("user = ann", "pwd = hunter2"): ("[account]", "[short_secret]"),
        ("pin=1234", "host=db", "uid=7"): ("[short_secret]", "[endpoint]", "[account]"),
        (BARE_SECRET, "host=db", "user=ann"): ("[bare_secret]", "host=db", "[account]"),
        ("host=db", BARE_SECRET, "pwd=abcd"): (
            "[endpoint]",
            BARE_SECRET,
            "[short_secret]",
        ),
        ("user=ann", "[other]", "pwd=abcd"): ("user=ann", "[other]", "pwd=abcd"),
    }
    result = mask_secrets(
        documents(spark, [(1, filler.join(fragments)) for fragments in cases])
    )
    assert {tuple(row.text.split(filler)) for row in result.collect()} == set(
        cases.values()
    )


def test_interval_join_matches_all_pairs_comparison(spark):
    rng = random.Random(2)
    fragments = [
        "user=ann",
        f"user={'n' * 90}",
        "pwd=abcd",
        "filler",
        "more filler",
        "\n\n",
    ]
    text = " ".join(rng.choices(fragments, [3, 1, 3, 5, 5, 1], k=500))
    expected = [
        (secret.start(), partner.start())
        for secret in re.finditer(r"pwd=\w+", text)
        for partner in re.finditer(r"user=\w+", text)
        for gap in [
            text[
                min(secret.end(), partner.end()) : max(secret.start(), partner.start())
            ]
        ]
        if len(gap) <= 20 and "\n\n" not in gap
    ]
    links = link_credentials(documents(spark, [(1, text)] * 2), reach=20)
    assert len(expected) > 50
    assert_rows_equal(links.select("secret.start", "partner.start"), expected)


def test_empty_input_returns_no_rows(spark):
    assert build_report(spark, []).isEmpty()
