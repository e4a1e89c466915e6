"""Strict parsers for JSON that may be truncated, surrounded by garbage or of the wrong schema.

``from_json`` alone is too permissive for such input: it ignores anything after the first value,
accepts single quotes, and coerces numbers to strings. Arguments are SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from platerank.sources.schemas import Schema, to_struct_type

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false',
    'allowNonNumericNumbers', 'false',
    'columnNameOfCorruptRecord', 'unreadable')"""

_STRING_ARRAY_PATTERN = r'\A\s*\[\s*(?:"(?:[^"\\]++|\\.)*+"[\s,]*+)*+\][ \t\r\n]*\z'
_DECIMAL_PATTERN = r"\A[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def parse_object(text: str, schema: Schema) -> Column:
    """Parse ``text`` into a struct, or null if it is not a single JSON object matching ``schema``.

    The text is parsed as the middle element of a three-element array. The outer two are sentinels
    holding a hash of the text (``_seal``), which the text cannot forge, so the array keeps that
    shape only if the text is exactly one complete value.
    """
    element_type = to_struct_type({**schema, "_seal": "bigint"})
    wrapper_schema = f"found array<{element_type}>, unreadable string"
    wrapped_json = """concat('{"found":[{"_seal":', seal, '},', given, ',{"_seal":', seal, '}]}')"""
    is_well_formed = (
        "w.unreadable IS NULL AND size(w.found) = 3 AND w.found[1] IS NOT NULL"
    )
    fields_sql = ", ".join(f"w.found[1].{name} AS {name}" for name in schema)
    return expr(f"""
        transform(array({text}), given -> transform(array(xxhash64(given)), seal -> transform(
            array(from_json({wrapped_json}, '{wrapper_schema}', {_STRICT_JSON_OPTIONS})),
            w -> if({is_well_formed} AND w.found[0]._seal = seal AND w.found[2]._seal = seal,
                    struct({fields_sql}), NULL)
        )[0])[0])[0]""")


def blank_string_values_sql(text: str) -> str:
    """Return SQL that replaces every JSON string value with an empty string, preserving keys."""
    content_pattern = r'(?:[^"\\]++|\\.)*+'
    return rf"""regexp_replace({text}, r'("{content_pattern}"\s*:)|("){content_pattern}(")', '$1$2$3')"""


def parse_string_array(text: str) -> Column:
    """Parse ``text`` as a single JSON array of strings, preserving order; null otherwise."""
    return expr(f"""
        CASE WHEN {text} RLIKE r'{_STRING_ARRAY_PATTERN}'
             THEN from_json({text}, 'array<string>', {_STRICT_JSON_OPTIONS}) END""")


def decimal_number(text: str) -> Column:
    """Parse ``text`` as a double. Non-numeric input, including 'NaN', becomes null."""
    return expr(
        f"if({text} RLIKE r'{_DECIMAL_PATTERN}', try_cast({text} AS double), NULL)"
    )


def whole_number(text: str) -> Column:
    """Parse ``text`` as a number and round to the nearest bigint, with ties away from zero."""
    return expr(f"""
        if({text} RLIKE r'{_DECIMAL_PATTERN}',
           try_cast(try_cast({text} AS decimal(38, 0)) AS bigint), NULL)""")


def with_column_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column that is evaluated once per row, even if later steps filter on it.

    The optimizer inlines a projected expression into every filter that references it. Generator
    output is not inlined, so the value is passed through a single-element ``explode``.
    """
    return df.withColumn(name, explode(array(column)))
