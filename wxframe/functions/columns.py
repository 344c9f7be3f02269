"""Column expressions shared by the operators.

All helpers return ``pyspark.sql.Column`` objects built from built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The measure columns of the observation table, in table order.
MEASURES = ("temp_max", "temp_min", "temp_mean", "precipitation")

# ISO calendar date text as the archive and the staging files write it.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; Spark ranks NaN above every number, which would
    otherwise win every ``max``."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def null_safe_differs(a: str | Column, b: str | Column) -> Column:
    """True when two values differ, a NULL against a value included."""
    return ~col_of(a).eqNullSafe(col_of(b))


def iso_date(text: str | Column) -> Column:
    """Parse strict ``yyyy-MM-dd`` text; anything else, including impossible
    calendar dates such as 2023-04-31, gives NULL.  The pattern check makes
    the cast (a fast fixed-format parser) as strict as the format."""
    t = col_of(text)
    return F.when(t.rlike(ISO_DATE_PATTERN), t.try_cast("date"))


def is_iso_date(text: str | Column) -> Column:
    return iso_date(text).isNotNull()


def format_iso(d: str | Column) -> Column:
    return F.date_format(col_of(d), "yyyy-MM-dd")


def at_midnight(d: str | Column) -> Column:
    """A date as a ``timestamp_ntz`` at midnight."""
    return col_of(d).cast("timestamp_ntz")


def month_start(d: str | Column) -> Column:
    return F.trunc(col_of(d), "month")


def typed_null(spark_type: str) -> Column:
    return F.lit(None).cast(spark_type)


def concat_key(city: str | Column, day: str | Column) -> Column:
    """The text key ``city || date`` with no separator; NULL when either part
    is NULL (``concat``, unlike ``concat_ws``, does not skip NULLs).  Keys
    built this way can collide ('A1' + '2026-...'), so joins use the two
    columns and this key is only for display and export."""
    return F.concat(col_of(city), col_of(day).cast("string"))


# White space at either end of a name, Unicode-aware.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def trim_space(c: str | Column) -> Column:
    """The text without leading and trailing white space of any script."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def moment(value):
    """A naive datetime as a ``timestamp_ntz`` column.

    ``F.lit(datetime)`` would make a zoned timestamp from the Python process's
    time zone, which shifts the bound where that differs from the session's.
    """
    return F.lit(value.isoformat()).cast("timestamp_ntz")
