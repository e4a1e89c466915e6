"""Conform tables from external sources (JDBC, CSV, a catalog) to the declared schemas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from platerank.functions.json_text import (
    decimal_number,
    parse_string_array,
    whole_number,
)
from platerank.sources.schemas import Schema

_STRING_PARSERS = {
    "double": decimal_number,
    "bigint": whole_number,
    "array<string>": parse_string_array,
}


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns, matched case-insensitively, and cast them to its types.

    Numbers may be strings or any numeric type, and arrays may be JSON strings. Fractional counts
    are rounded to the nearest integer. Unparseable values become null.
    """
    source_types = {name.lower(): dtype for name, dtype in df.dtypes}
    return df.select(
        *(
            _cast_column(name, source_types[name], dtype)
            for name, dtype in schema.items()
        )
    )


def _cast_column(name: str, source_type: str, target_type: str) -> Column:
    if source_type == target_type:
        return col(name)
    if target_type in _STRING_PARSERS:
        # Casting via string keeps a 32-bit 4.3 from turning into 4.300000190734863.
        return _STRING_PARSERS[target_type](f"CAST({name} AS string)").alias(name)
    return col(name).try_cast(target_type).alias(name)
