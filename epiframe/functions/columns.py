"""Scalar Column expressions.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# Field texts that CSV feeds use for a missing value, as the exploratory
# reader treats them.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# Numeric fields: an optional sign, digits with an optional fraction, an
# optional exponent; or an infinity word in any case.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_INFINITY = r"^(?i)[+-]?(inf|infinity)$"
_INTEGER = r"^[+-]?[0-9]+$"
_BOOLEAN_WORDS = ("True", "False", "TRUE", "FALSE", "true", "false")

POS_INF = float("inf")
NEG_INF = float("-inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_date(c: Column | str, fmt: str = DATE_FORMAT) -> Column:
    """Parse text as a date; anything that is not exactly ``fmt`` naming a
    real calendar day becomes NULL and the row is kept.

    The shape test rejects white space, trailing junk and one-digit months
    that the lenient parser would accept.
    """
    c = _col(c)
    if fmt != DATE_FORMAT:
        return F.try_to_date(c, fmt)
    return F.when(c.rlike(_DATE_SHAPE), F.try_to_date(c, fmt))


def nan_to_null(c: Column | str) -> Column:
    """NaN is a missing value in the panel, so turn it into NULL."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def inf_to_null(c: Column | str) -> Column:
    """Both infinities (and NaN) become NULL; finite values pass."""
    c = _col(c)
    return F.when((F.abs(c) != F.lit(POS_INF)) & ~F.isnan(c), c)


def rate_per(num: Column | str, den: Column | str, scale: float = 100000) -> Column:
    """``num / den * scale``; NULL when either side is NULL or ``den`` is 0.

    The division comes first, as in a per-capita rate taken row by row.
    """
    return F.try_divide(_col(num), _col(den)) * F.lit(float(scale))


def ratio_ieee(num: Column | str, den: Column | str) -> Column:
    """IEEE-style quotient: x/0 is +inf for x > 0, -inf for x < 0 and
    NULL for 0/0; otherwise the ordinary quotient."""
    num, den = _col(num), _col(den)
    return (
        F.when(den != 0, F.try_divide(num, den))
        .when((den == 0) & (num > 0), F.lit(POS_INF))
        .when((den == 0) & (num < 0), F.lit(NEG_INF))
    )


def round_half_even(c: Column | str, digits: int = 2) -> Column:
    """Round to ``digits`` decimals by scaling, rounding to the nearest
    integer with ties to even, and scaling back (so 0.125 gives 0.12)."""
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def not_after_day(c: Column | str, as_of: _dt.date | str | None = None) -> Column:
    """True when the value falls on ``as_of`` (default: today) or earlier,
    compared by calendar day."""
    limit = F.current_date() if as_of is None else F.lit(as_of).cast("date")
    return F.to_date(_col(c)) <= limit


def is_missing_token(c: Column | str, tokens=MISSING_TOKENS) -> Column:
    """True for NULL or one of the missing-value words of a CSV feed."""
    c = _col(c)
    return c.isNull() | c.isin(list(tokens))


def parse_number(c: Column | str) -> Column:
    """Read a CSV field as a double.

    Missing words give NULL, ``inf``/``infinity`` in any case (optionally
    signed) give the matching infinity, decimal literals their value and
    anything else NULL.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_DECIMAL), c.try_cast("double"))
        .when(c.rlike(_INFINITY), F.when(c.startswith("-"), F.lit(NEG_INF)).otherwise(F.lit(POS_INF)))
    )


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(_INTEGER)


def is_float_text(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(_DECIMAL) | c.rlike(_INFINITY)


def is_boolean_text(c: Column | str) -> Column:
    return _col(c).isin(list(_BOOLEAN_WORDS))


def missing_or_negative_expr(c: Column | str) -> Column:
    """True for NULL or a negative value (negative infinity included)."""
    c = _col(c)
    return F.coalesce(c < 0, F.lit(True))


def pandas_dtype(spark_type: str) -> str:
    """The pandas dtype label a column of this Spark type is reported as."""
    if spark_type == "string":
        return "object"
    if spark_type in ("date", "timestamp", "timestamp_ntz"):
        return "datetime64[ns]"
    if spark_type in ("double", "float"):
        return "float64"
    if spark_type in ("bigint", "int", "smallint", "tinyint"):
        return "int64"
    if spark_type == "boolean":
        return "bool"
    return "object"
