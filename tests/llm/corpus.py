"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

# Column and variable names that the operators use internally.
CONFLICTING_COLUMNS = (
    "original doc_key words lines spans base added kept n_words failure_bits size shard slot ids "
    "row_id node class_id count values start end found phrase perplexity key row a.b"
).split()


def random_text(seed, num_words, vocabulary=5000):
    """Generate random words without digits, deterministically for a given seed."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubkmrt")
    return " ".join(
        str(100 + rng.randrange(vocabulary)).translate(digits_to_letters)
        for _ in range(num_words)
    )


def documents(spark, rows):
    """Build a ``(doc_id, text)`` DataFrame with extra columns to expose name collisions."""
    df = make_df(spark, {"doc_id": "bigint", "text": "string"}, rows)
    return df.select("*", *(lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def edge_case_rows(text):
    """Return edge cases for ``text``: nulls, blanks, a duplicate row and ID, and a long text."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t"),
        (None, None),
        (None, text),
        (9004, text),
        (9004, text),
        (9004, random_text("same id", 30)),
        (9005, f"{random_text('long', 60_000)} 😀 {text}"),
    ]


def read_stored_rows(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(df, expected):
    """Assert that the DataFrame's rows equal the expected tuples, ignoring order."""
    actual = Counter(map(tuple, df.collect()))
    expected = Counter(map(tuple, expected))
    assert (actual - expected, expected - actual) == ({}, {})
