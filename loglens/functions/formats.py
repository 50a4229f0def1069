"""Text formats used in reports, as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_decimal(x: Column) -> Column:
    """A double with one decimal, rounded on its exact binary value with halves to
    even (6.25 -> "6.2", 83.333 -> "83.3"). ``format_number`` rounds that way; its
    digit grouping never applies to the percentages formatted here (at most 100)."""
    return F.format_number(x, 1)


def percent_text(x: Column) -> Column:
    """``83.3%``."""
    return F.concat(one_decimal(x), F.lit("%"))


def count_text(n: Column) -> Column:
    """A count as plain digits, without separators."""
    return n.cast("bigint").cast("string")


def lookback_label(minutes: Column) -> Column:
    """``Last 1d 2h 5m``: zero parts are left out, except minutes when both others
    are zero (``Last 0m``)."""
    d = F.floor(minutes / 1440)
    h = F.floor((minutes % 1440) / 60)
    m = minutes % 60
    parts = F.concat_ws(
        " ",
        F.when(d > 0, F.concat(d.cast("string"), F.lit("d"))),
        F.when(h > 0, F.concat(h.cast("string"), F.lit("h"))),
        F.when((m > 0) | ((d == 0) & (h == 0)), F.concat(m.cast("string"), F.lit("m"))),
    )
    return F.concat(F.lit("Last "), parts)
