"""Calendar validation of dates held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mdrecon.functions.cols import as_col


def is_valid_iso_date(column) -> Column:
    """TRUE when the text is exactly ``YYYY-MM-DD`` (ASCII digits) naming a real day of the
    proleptic Gregorian calendar with year 0001-9999. No trimming. NULL for NULL.

    Checked arithmetically rather than with a date parser, so leniency of a parser cannot
    creep in and a malformed value never raises under ANSI mode.
    """
    c = as_col(column)
    shaped = (F.length(c) == 10) & c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
    y = F.substring(c, 1, 4).try_cast("int")
    m = F.substring(c, 6, 2).try_cast("int")
    d = F.substring(c, 9, 2).try_cast("int")
    leap = ((y % 4 == 0) & (y % 100 != 0)) | (y % 400 == 0)
    days_in_month = (
        F.when(m == 2, F.when(leap, 29).otherwise(28))
        .when(m.isin(4, 6, 9, 11), 30)
        .otherwise(31)
    )
    valid = (y >= 1) & (m >= 1) & (m <= 12) & (d >= 1) & (d <= days_in_month)
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        shaped & F.coalesce(valid, F.lit(False))
    )
