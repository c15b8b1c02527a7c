"""Derived columns of silver and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def model_category(model_id: str | Column = "model_id") -> Column:
    """Text of the model id before its first hyphen.

    The whole id when it has no hyphen, empty text when it starts with one,
    NULL for a NULL id.
    """
    return F.substring_index(_col(model_id), "-", 1)


def rev_per_unit(revenue: str | Column = "revenue", units: str | Column = "units_sold") -> Column:
    """Revenue divided by units as an unrounded double; NULL for zero or NULL units.

    Negative values divide normally.  The guard keeps ANSI mode from raising.
    """
    units_col = _col(units)
    return F.when(units_col != 0, _col(revenue).cast("double") / units_col.cast("double"))


def trim_spaces(c: str | Column) -> Column:
    """Strip leading and trailing U+0020 spaces only (tabs and other blanks are kept)."""
    return F.trim(_col(c))


def _days_in_month(year: Column, month: Column) -> Column:
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    return (
        F.when(month == 2, F.when(leap, F.lit(29)).otherwise(F.lit(28)))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .otherwise(F.lit(31))
    )


def is_real_date(
    year: str | Column = "year", month: str | Column = "month", day: str | Column = "day"
) -> Column:
    """True when year, month and day form a real proleptic Gregorian date (NULL on NULL input).

    Written as arithmetic so that it never raises, whatever the ANSI setting.
    """
    y, m, d = _col(year), _col(month), _col(day)
    return (
        y.between(1, 9999)
        & m.between(1, 12)
        & d.between(F.lit(1), _days_in_month(y, m))
    )


def sale_date(
    year: str | Column = "year", month: str | Column = "month", day: str | Column = "day"
) -> Column:
    """Calendar date of a sale, NULL when the parts do not form a real date."""
    y, m, d = _col(year), _col(month), _col(day)
    return F.when(is_real_date(y, m, d), F.make_date(y, m, d))
