"""Numeric column expressions: tolerant casts and exact rounding.

Scores are integers, so totals are whole tenths and means are ratios of
integers. Rounding those ratios with integer arithmetic avoids the
half-way errors of rounding a binary double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional point,
# optional exponent. Java-only forms such as "1d", "NaN" or hex are refused.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_int(c) -> Column:
    """Text to INT; anything that is not a whole number in range is NULL."""
    return col(c).try_cast("int")


def to_double(c) -> Column:
    """Text to DOUBLE; anything that is not a plain decimal number is NULL."""
    c = col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("double"))


def int_div(a, b) -> Column:
    """Exact integral division of two integral columns (SQL `div`)."""
    return F.call_function("div", col(a), col(b))


def round_ratio(num, den, places: int = 1) -> Column:
    """num / den rounded half away from zero to `places` decimals, exactly.

    num and den are integral columns; NULL when den is NULL or 0.
    """
    num = col(num).cast("long")
    den = col(den).cast("long")
    scaled = num * F.lit(10**places)
    magnitude = int_div(F.abs(scaled) * 2 + den, den * 2)
    rounded = F.when(scaled < 0, -magnitude).otherwise(magnitude)
    return F.when(den > 0, rounded / F.lit(float(10**places)))


def ratio(num, den) -> Column:
    """num / den as DOUBLE, NULL when den is 0 or NULL."""
    return F.when(col(den) != 0, col(num) / col(den))


def strict_int(c) -> Column:
    """Text to INT, failing the query on bad text (ANSI cast)."""
    return col(c).cast("int")


def strict_double(c) -> Column:
    """Text to DOUBLE, failing the query on bad text (ANSI cast)."""
    return col(c).cast("double")
