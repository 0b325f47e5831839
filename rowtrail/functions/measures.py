"""Numeric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import count_if, expr, when


def annual_compensation(monthly_salary: Column, bonus_percent: Column) -> Column:
    """Return the annual salary plus bonus, or null if either input is null, negative or non-finite."""

    def is_finite_non_negative(number: Column) -> Column:
        # Spark orders NaN above infinity, so the upper bound rules out both.
        return (number >= 0) & (number < float("inf"))

    return when(
        is_finite_non_negative(monthly_salary) & is_finite_non_negative(bonus_percent),
        (1 + bonus_percent / 100) * 12 * monthly_salary,
    )


def parity_counts(number: Column) -> list[Column]:
    """Return the ``n_even``, ``n_odd`` and ``verdict`` aggregates. Non-integers count as odd; nulls are ignored."""
    n_even = count_if(number % 2 == 0)
    n_odd = count_if(number % 2 != 0)
    verdict = (
        when(n_even > n_odd, "TRUE").when(n_odd > n_even, "FALSE").otherwise("EQUAL")
    )
    return [n_even.alias("n_even"), n_odd.alias("n_odd"), verdict.alias("verdict")]


def deterministic_uniform(seed: int, *columns: str) -> Column:
    """Return a pseudo-random number in [0, 1) that, unlike ``rand``, depends only on the seed and column values."""
    return expr(
        f"shiftrightunsigned(xxhash64({seed:d}L, {', '.join(columns)}), 11) / pow(2, 53)"
    )
