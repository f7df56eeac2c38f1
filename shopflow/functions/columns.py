"""Column expressions shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

# Vietnamese status and stock notices; the texts must match exactly.
MSG_NOT_RECORDED = "SLSP chưa được ghi nhận"
MSG_BELOW = "có SLSP không đạt"
MSG_HAS = "có "
MSG_UNITS = "sản phẩm"
MSG_RESTOCK_HEAD = "CẦN NHẬP THÊM"
MSG_RESTOCK_CODE = " SẢN PHẨM MÃ "
MSG_RESTOCK_FROM = " TỪ "
MSG_LOW_HEAD = "MÃ SẢN PHẨM "
MSG_LOW_LEFT = " HIỆN CHỈ CÒN"
MSG_LOW_TAIL = " SẢN PHẨM"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def month_text(d: str | Column) -> Column:
    """'MM-yyyy' text of a date."""
    return F.date_format(col(d), "MM-yyyy")



def weekday(d: str | Column) -> Column:
    """Weekday with Sunday = 1 to Saturday = 7."""
    return F.dayofweek(col(d))


def years_between_boundaries(start: str | Column, end: str | Column) -> Column:
    """Calendar-year boundaries crossed from start to end (31 Dec to 1 Jan is 1)."""
    return (F.year(col(end)) - F.year(col(start))).cast("int")



def pad_right(value: Column, width: int) -> Column:
    """Text of a value padded on the right with spaces to ``width``; longer text is kept whole."""
    text = value.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.rpad(text, width, " "))


def pad_left(value: Column, width: int) -> Column:
    """Text of a value padded on the left with spaces to ``width``; longer text is kept whole."""
    text = value.cast("string")
    return F.when(F.length(text) >= width, text).otherwise(F.lpad(text, width, " "))


def action_is(action: str | Column, kind: str) -> Column:
    """Match an action name ignoring case and trailing spaces."""
    return F.lower(F.rtrim(col(action))) == F.lit(kind.lower())


def ratio(num: Column, den: Column, truncate: bool) -> Column:
    """num / den as a double, truncated to a whole number when ``truncate``; null when den is 0."""
    exact = num.cast("double") / den.cast("double")
    value = F.floor(exact).cast("double") if truncate else exact
    return F.when(den > 0, value)
