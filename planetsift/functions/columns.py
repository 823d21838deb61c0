"""Column expressions shared by every job.

All of these are plain Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  Anything else - 'NaN', 'inf', '1d', '0x1p3',
# 'n/a' - is not a number here, even where Spark's own cast would accept it.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_EDGE_WHITESPACE = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space, tabs and line breaks included."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def finite_or_null(c: Column) -> Column:
    """Keep finite doubles; NaN and both infinities become NULL."""
    d = c.cast("double")
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def parse_number(c: Column) -> Column:
    """Text to double by the decimal rule; junk, NaN and overflow give NULL."""
    t = strip_ws(c.cast("string"))
    return finite_or_null(F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))


def is_unparsable(c: Column) -> Column:
    """True for a non-null cell that the decimal rule turns into NULL."""
    return c.isNotNull() & parse_number(c).isNull()


def disposition_token(c: Column) -> Column:
    """Upper-cased disposition with surrounding white space removed."""
    return F.upper(strip_ws(c))


def label_from_token(token: Column, positive: Iterable[str], negative: Iterable[str]) -> Column:
    """1, 0 or NULL by vocabulary; any other token gives NULL."""
    return (
        F.when(token.isin(list(positive)), F.lit(1))
        .when(token.isin(list(negative)), F.lit(0))
        .cast("int")
    )


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den as double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def null_double() -> Column:
    return F.lit(None).cast("double")


def display_name(c: Column) -> Column:
    """'period_d' -> 'Period D': underscores to spaces, words capitalised."""
    return F.initcap(F.regexp_replace(c, "_", " "))


def utc_day(ts: Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))
