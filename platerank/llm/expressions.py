"""SQL expression builders for processing whole texts. Arguments and results are SQL strings."""

from __future__ import annotations

import re
from string import ascii_lowercase, ascii_uppercase

from platerank.functions.text import to_sql_literals

_ASCII_RANGE_PATTERN = re.compile(r"0-9|A-Z|a-[fz]|\\x[0-7][0-9A-F]-\\x[0-7][0-9A-F]")


def let(body: str, **values: str) -> str:
    """Bind names to expressions within ``body``. Each binding may reference earlier ones.

    Each value is evaluated once per row. With a column alias, the optimizer would inline the
    expression into the lambdas that use it and evaluate it once per array element.
    """
    for name, value in reversed(values.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan_sql(array_expr: str, combine_template: str) -> str:
    """Build an inclusive prefix scan of an array, using a template such as ``'{} + {}'``.

    Each pass doubles the stride, so the cost is O(n log n). Appending one by one would be O(n^2).
    """
    step_expr = combine_template.format("total", "totals[place - shiftleft(1, pass)]")
    return let(
        "aggregate(sequence(0, int(log2(size(numbers) + 1))), numbers, (totals, pass) -> "
        f"transform(totals, (total, place) -> if(place < shiftleft(1, pass), total, {step_expr})))",
        numbers=array_expr,
    )


def regex_literal(pattern: str) -> str:
    """Convert a regex to a SQL literal, expanding common ASCII ranges into individual characters.

    Java matches listed characters with a single table lookup but tests ranges sequentially, which
    is several times slower.
    """

    def expand_range(match: re.Match) -> str:
        first, last = (
            int(bound[2:], 16) if bound[1:] else ord(bound)
            for bound in match[0].split("-")
        )
        return "".join(f"\\x{code:02X}" for code in range(first, last + 1))

    return to_sql_literals(_ASCII_RANGE_PATTERN.sub(expand_range, pattern))


def ascii_lower(text_expr: str) -> str:
    """Lowercase the ASCII letters A-Z, leaving all other characters unchanged."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
