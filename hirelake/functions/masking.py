"""Masking of personal data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.numbers import col

PHONE_MASK_PREFIX = "***-***-"

# SQL body of the phone mask, for registration as a SQL scalar function.
MASK_PHONE_SQL = (
    "CASE WHEN is_admin THEN phone WHEN phone IS NULL THEN NULL "
    f"ELSE concat('{PHONE_MASK_PREFIX}', right(phone, 4)) END"
)


def mask_phone(phone, reader_is_admin) -> Column:
    """Admins see the phone; others see '***-***-' and its last 4 characters."""
    admin = reader_is_admin if isinstance(reader_is_admin, Column) else F.lit(bool(reader_is_admin))
    p = col(phone)
    return F.when(admin, p).when(p.isNotNull(), F.concat(F.lit(PHONE_MASK_PREFIX), F.right(p, F.lit(4))))


def register_mask_phone(spark, name: str = "mask_phone") -> str:
    """Register mask_phone(phone STRING, is_admin BOOLEAN) as a SQL function."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(phone STRING, is_admin BOOLEAN) "
        f"RETURNS STRING RETURN {MASK_PHONE_SQL}"
    )
    return name


# Ten digits as 3, 3 and 4, joined by '-', '.' or a space, that are no part of
# a longer run of digits; a country code ('+' and 1 to 3 digits) belongs to them.
PHONE_NUMBER = r"(?:\+[0-9]{1,3}[-. ]|(?<![0-9]))[0-9]{3}[-. ][0-9]{3}[-. ]([0-9]{4})(?![0-9])"


def mask_phone_numbers(text: Column) -> Column:
    """Replace every phone number in a text by the mask and its last 4 digits."""
    return F.regexp_replace(text, PHONE_NUMBER, PHONE_MASK_PREFIX + "$1")


def count_phone_numbers(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(PHONE_NUMBER)), F.lit(0))
