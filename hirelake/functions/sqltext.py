"""Building blocks for the reference SQL (DuckDB dialect) that tests run
beside each query, so both engines state the same rules the same way."""

from __future__ import annotations

INT_TEXT = r"\s*[+-]?[0-9]+\s*"
DECIMAL_TEXT = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def int_of(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{INT_TEXT}') THEN try_cast({c} AS INTEGER) END"


def double_of(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '{DECIMAL_TEXT}') THEN try_cast({c} AS DOUBLE) END"


def round_ratio(num: str, den: str, places: int = 1) -> str:
    """num / den rounded half away from zero, as integer arithmetic."""
    scale = 10**places
    n = f"CAST(({num}) AS HUGEINT) * {scale}"
    d = f"CAST(({den}) AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(sign({n}) * ((abs({n}) * 2 + {d}) // ({d} * 2)) AS DOUBLE) / {float(scale)} END)"
    )


def tenths(c: str) -> str:
    return f"CAST(round({c} * 10) AS BIGINT)"
