"""Scalar ``Column`` expressions used throughout the library.

Spark runs with ANSI arithmetic, where ``x / 0.0`` raises and
``try_divide`` returns NULL.  Features follow IEEE float rules instead:
``x / 0`` is +/-infinity for ``x != 0`` and ``0 / 0`` is undefined (NULL).
``ieee_divide`` implements that without leaving the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")

# A landed trading date must start with YYYY-MM-DD.
_DATE_PREFIX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def calendar_date(text: Column | str) -> Column:
    """Calendar date written in the first ten characters of ``text``.

    Any time and UTC offset after the date are ignored on purpose: the bar
    belongs to the exchange's local day, and converting the instant to UTC
    would move some bars a day back.  Text that does not start with a valid
    ``YYYY-MM-DD`` date gives NULL.
    """
    text = F.col(text) if isinstance(text, str) else text
    head = F.substring(text, 1, 10)
    # The pattern fixes the layout; the cast rejects impossible days (2023-02-30).
    return F.when(text.rlike(_DATE_PREFIX), head.try_cast("date"))


def is_number(text: Column) -> Column:
    """True if text is a decimal number; a cast would also take ``NaN``, ``Infinity`` and ``1d``."""
    return text.rlike(_NUMBER)


def nan_to_null(x: Column | str) -> Column:
    """Replace NaN by NULL so that missing values have one representation."""
    x = F.col(x) if isinstance(x, str) else x
    return F.nanvl(x, F.lit(None).cast("double"))


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, finite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def finite_or_null(x: Column) -> Column:
    """The value if it is finite, else NULL."""
    return F.when(is_finite(x), x)


def ieee_divide(a: Column, b: Column) -> Column:
    """``a / b`` with IEEE semantics: x/0 is +/-inf, 0/0 and NaN are NULL."""
    a = a.cast("double")
    b = b.cast("double")
    q = (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(b != 0, a / F.when(b != 0, b))
        .when(a > 0, F.lit(INF))
        .when(a < 0, F.lit(-INF))
    )
    return nan_to_null(q)


def defined(x: Column) -> Column:
    """True where a derived value exists: not NULL and not NaN (infinity counts)."""
    return x.isNotNull() & ~F.isnan(x)


def fill_missing(x: Column, value: float) -> Column:
    """Replace NULL by a constant."""
    return F.coalesce(x, F.lit(value))


def signed_by(x: Column, cond: Column) -> Column:
    """``x`` where ``cond`` holds, else ``-x``; a NULL condition takes ``-x``."""
    return F.when(cond, x).otherwise(-x)


def years_before(as_of: dt.date | str | Column, years: int) -> Column:
    """``as_of`` minus a number of calendar years, as a date column."""
    return F.add_months(as_date(as_of), -12 * years)


def as_date(value: dt.date | str | Column) -> Column:
    """A date literal from a ``date``, ISO text or an existing column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_date(F.lit(value))


def to_iso_date(value: dt.date | str) -> dt.date:
    """Normalise a date argument given as ``date`` or ISO text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def shift_years(day: dt.date, years: int) -> dt.date:
    """Calendar shift used for pushed-down bounds; 29 February maps to the 28th."""
    try:
        return day.replace(year=day.year + years)
    except ValueError:
        return day.replace(year=day.year + years, day=28)


def iso_text(d: Column | str) -> Column:
    """Format a date as ``YYYY-MM-DD`` text, for exports."""
    d = F.col(d) if isinstance(d, str) else d
    return F.date_format(d, "yyyy-MM-dd")
