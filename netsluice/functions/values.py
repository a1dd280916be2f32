"""Helper expressions for string and numeric columns."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_upper(text: Column | str) -> Column:
    """Uppercase the ASCII letters in `text`, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a long; return null for any other input or on overflow."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("long"))


def is_finite(value: Column) -> Column:
    """Check whether a double is neither NaN nor infinite. Spark orders NaN above infinity."""
    return (value > float("-inf")) & (value < float("inf"))


def once(expr: Column) -> Column:
    """Force `expr` to be evaluated only once per row. Use it as a top-level column, at most one per `select`.

    Spark inlines a regular column's expression into every filter that references it, which repeats
    expensive parsing. Generator output is not inlined.
    """
    return F.explode_outer(F.array(expr))


def sum_if(condition: Column, amount: Column | str) -> Column:
    """Sum `amount` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.sum(
        F.when(
            condition, F.col(amount) if isinstance(amount, str) else amount
        ).otherwise(0)
    )
