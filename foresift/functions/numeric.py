"""Numeric column expressions. Missing values are always represented as null."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    least,
    lit,
    nanvl,
    rint,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

# Floating-point sums depend on summation order, so scores are rounded to this many decimal places before comparison.
COMPARISON_PLACES = 9
LOGIT_LIMIT = 500.0
DEFAULT_SEED = 42


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def array_of(columns: Sequence[str]) -> Column:
    """Combine the named columns into an array column, preserving their order."""
    return expr(f"array({', '.join(f'`{name}`' for name in columns)})")


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null to exclude it from comparisons and aggregates. Spark orders NaN above every number."""
    return nanvl(value, expr("double(NULL)"))


def clip(
    value: Column | str, low: float | None = None, high: float | None = None
) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = nan_to_null(value)
    return when(value.isNotNull(), least(greatest(value, lit(low)), lit(high)))


def rescale(value: Column | str, center: float, scale: float) -> Column:
    return (nan_to_null(value) - center) / scale


def sigmoid(logit: Column | str) -> Column:
    return 1.0 / (1.0 + exp(-clip(logit, -LOGIT_LIMIT, LOGIT_LIMIT)))


def threshold_label(
    probability: Column | str, threshold: float = 0.5, positive=1, negative=0
) -> Column:
    """Return ``positive`` at or above the threshold, ``negative`` below it, and null for a missing probability."""
    meets_threshold = nan_to_null(probability) >= threshold
    return when(meets_threshold, positive).when(~meets_threshold, negative)


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is zero."""
    return try_divide(100.0 * as_column(part), total)


def rounded(value: Column | str, places: int) -> Column:
    """Round with NumPy semantics. This is much faster than ``bround``, which converts to decimal."""
    scale = 10.0**places
    return rint(as_column(value) * scale) / scale


def comparable(score: Column | str) -> Column:
    """Round a score so that rankings do not depend on floating-point summation order."""
    return rounded(score, COMPARISON_PLACES)


def weighted_sum(
    intercept: float, weights: Sequence[float], columns: Sequence[str]
) -> Column:
    terms = [
        f"{float(weight)!r}D * `{name}`"
        for weight, name in zip(weights, columns, strict=True)
    ]
    return expr(" + ".join([f"{float(intercept)!r}D", *terms]))


def dot(left: str, right: str, length: int) -> Column:
    """Compute the dot product of two array columns of size ``length``, unrolled for code generation."""
    # Whole-stage codegen would put all terms in one method, too large for the JIT compiler. It skips projections that
    # contain a higher-order function, so adding this zero makes Spark compile the terms into smaller methods.
    zero = "aggregate(array(0D), 0D, (total, term) -> total + term)"
    return expr(
        " + ".join([zero, *(f"`{left}`[{i}] * `{right}`[{i}]" for i in range(length))])
    )


def seeded_hash(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a deterministic 64-bit hash of the key that is stable across retries and repartitioning.

    Each ``salt`` gives an independent pseudorandom value. Distinct bigint keys never collide.
    """
    return xxhash64(lit(f"{salt}:{seed}"), key)


def seeded_uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Like :func:`seeded_hash`, but uniform in [0, 1)."""
    return shiftrightunsigned(seeded_hash(key, salt, seed), 11) / float(2**53)
