"""Building blocks of the reference SQL kept beside each report.

Each report module carries DuckDB SQL that states the same result independently of the
DataFrame code; the tests run both over the same tables and compare. These helpers write the
exact two-place rounding in integer arithmetic, which DuckDB evaluates without floating point:
for n >= 0 and d > 0, ``(200 n + d) // (2 d)`` is ``100 n / d`` rounded half up.
"""

from __future__ import annotations

# Characters with the Unicode White_Space property, as an RE2 character class.
WHITE_SPACE_CLASS = r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def hundredths(numerator: str, denominator: str, times: int = 1) -> str:
    """SQL for ``times * numerator / denominator`` in hundredths, rounded half up; NULL on a zero divisor."""
    n = f"CAST({numerator} AS HUGEINT)"
    d = f"CAST({denominator} AS HUGEINT)"
    return f"((200 * {times} * {n} + {d}) // (2 * NULLIF({d}, 0)))"


def r2(numerator: str, denominator: str, times: int = 1) -> str:
    """SQL for the exact rounded ratio as DOUBLE."""
    return f"(CAST({hundredths(numerator, denominator, times)} AS DOUBLE) / 100)"


def strip_sql(column: str) -> str:
    """SQL removing every quote, then leading and trailing Unicode white space."""
    return (
        f"regexp_replace(regexp_replace(replace({column}, '\"', ''), '^{WHITE_SPACE_CLASS}+', ''),"
        f" '{WHITE_SPACE_CLASS}+$', '')"
    )
