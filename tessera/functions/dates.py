"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# month/day/four-digit year, with or without leading zeros
MONTH_DAY_YEAR = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def parse_month_day_year(col: Column | str) -> Column:
    """Text such as ``3/7/2026`` or ``03/07/2026`` as a date; anything else is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(MONTH_DAY_YEAR), F.try_to_date(c, "M/d/yyyy"))


def age_in_years(dob: Column | str, as_of: str) -> Column:
    """Whole days from the birth date to ``as_of`` divided by 365, truncated.

    This is a day count, not a calendar age: leap days make it drift by a day
    every four years, which is the rule the fraud features were trained with.
    """
    d = F.col(dob) if isinstance(dob, str) else dob
    return (F.datediff(F.lit(as_of).cast("date"), F.to_date(d)) / F.lit(365)).cast("int")


def with_date_parts(df: DataFrame, ts: str, prefix: str = "") -> DataFrame:
    """Add month, day of month and hour of a timestamp."""
    return df.withColumns({
        f"{prefix}month": F.month(ts),
        f"{prefix}day": F.dayofmonth(ts),
        f"{prefix}hour": F.hour(ts),
    })


def date_and_time(date_col: Column | str, time_col: Column | str) -> Column:
    """``yyyy-MM-dd`` plus ``HH:mm:ss`` text as a UTC timestamp (null if either fails)."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return F.try_to_timestamp(F.concat_ws(" ", d, t), F.lit("yyyy-MM-dd HH:mm:ss"))
