"""Per-row scalar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_bigint_or_null(text: Column) -> Column:
    """Integer value of text made of an optional sign and digits (surrounding blanks allowed);
    null for anything else, such as '1.7', '' or 'abc', and for out-of-range values."""
    return text.try_cast("bigint")


def normalized_label(text: Column) -> Column:
    """Text trimmed of surrounding spaces and lower-cased; accents and inner text are kept."""
    return F.lower(F.trim(text))


def exact_mean(total: Column, count: Column) -> Column:
    """Mean of a decimal(_, 2) sum over a count, rounded half up once to 6 decimals.

    Dividing a decimal(38, 2) by a decimal(20, 0) yields decimal(38, 6) directly, so the quotient
    is rounded a single time (Spark's ``avg`` rounds twice). Null when the count is 0.
    """
    quotient = total.cast("decimal(38,2)") / count.cast("decimal(20,0)")
    return F.when(count > 0, quotient.cast("decimal(22,6)"))
