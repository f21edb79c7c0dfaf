"""Date rules: strict parsing of text dates and calendar attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drillyard.functions.text import ColumnOrName, _col

# Accepted text shapes, tried in order. The patterns anchor with \z so that a
# trailing newline or carriage return never passes the shape test.
ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
DATE_FORMATS: tuple[tuple[str, str, str], ...] = (
    ("iso", ISO_SHAPE, "yyyy-MM-dd"),
    ("day_first", DAY_FIRST_SHAPE, "dd/MM/yyyy"),
)


def parse_date(c: ColumnOrName) -> Column:
    """The date named by ``c`` if it is exactly ``yyyy-MM-dd`` or
    ``dd/MM/yyyy`` in digits, with nothing around it, and a real calendar date;
    otherwise NULL. ``2024-7-5``, `` 2024-07-05`` and ``2024-02-30`` are NULL."""
    col = _col(c)
    expr = None
    for _, shape, fmt in DATE_FORMATS:
        cond = col.rlike(shape)
        parsed = F.try_to_date(col, fmt)
        expr = F.when(cond, parsed) if expr is None else expr.when(cond, parsed)
    return expr


def date_shape(c: ColumnOrName) -> Column:
    """How a raw date value parses: ``iso``, ``day_first``, ``unparsed`` for any
    other non-NULL value (padded, unpadded, impossible), or ``missing``."""
    col = _col(c)
    expr = F.when(col.isNull(), F.lit("missing"))
    for name, shape, fmt in DATE_FORMATS:
        expr = expr.when(col.rlike(shape) & F.try_to_date(col, fmt).isNotNull(), F.lit(name))
    return expr.otherwise(F.lit("unparsed"))


def date_key(c: ColumnOrName) -> Column:
    """Date as the integer ``yyyyMMdd``; NULL stays NULL."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def sunday_week(c: ColumnOrName) -> Column:
    """Sunday-based week of the year, 0-53: days before the year's first Sunday
    are week 0 (2020-01-01 is week 0, 2020-01-05 week 1)."""
    d = _col(c)
    return F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")


def calendar_attributes(df: DataFrame, date_col: str) -> DataFrame:
    """Add calendar attributes of ``date_col``: weekday number (1 Sunday to
    7 Saturday) and full English name, Sunday-based week, month number and
    full name, quarter, year and a weekend flag."""
    d = F.col(date_col)
    return df.withColumns(
        {
            "date_id": date_key(d),
            "day_of_week": F.dayofweek(d),
            "day_name": F.date_format(d, "EEEE"),
            "week_of_year": sunday_week(d),
            "month": F.month(d),
            "month_name": F.date_format(d, "MMMM"),
            "quarter": F.quarter(d),
            "year": F.year(d),
            "is_weekend": F.when(F.dayofweek(d).isin(1, 7), 1).otherwise(0),
        }
    )


def age_in_years(birth: ColumnOrName, at: ColumnOrName, as_of_year: int) -> Column:
    """Whole calendar years from birth to ``at`` (``year(at) - year(birth)``);
    ``as_of_year`` when ``at`` is NULL; NULL without a birth date. Birthdays are
    ignored on purpose: the age is an enrolment-year figure."""
    return (F.coalesce(F.year(_col(at)), F.lit(as_of_year)) - F.year(_col(birth))).cast("int")
