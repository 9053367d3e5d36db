"""Exact order statistics and quantiles.

Spark's built-ins are unsuitable here: ``percentile`` collects every distinct value of a group in one task, and
``percentile_approx`` does not interpolate.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import count, expr

from foresift.functions.numeric import nan_to_null
from foresift.operators.ordering import with_running_totals

MAX_COLLECTED_VALUES = 50_000

_CELLS = 200
_SKETCH_ACCURACY = 4 * _CELLS
_SKETCH_LEVELS = f"CAST(split('{' '.join(str(i / _CELLS) for i in range(_CELLS + 1))}', ' ') AS array<double>)"


@dataclass
class _Bracket:
    """A closed interval containing the value at ``position`` of a sorted series.

    At most ``inside`` rows lie strictly between the bounds.
    """

    series: int
    position: int = 0
    low: float = -math.inf
    high: float = math.inf
    inside: float = math.inf

    def _terms(self) -> tuple[str, str, str]:
        return (
            f"double(series_{self.series})",
            f"double('{self.low}')",
            f"double('{self.high}')",
        )

    def tally(self) -> str:
        """Build SQL to count rows at or below ``low``, and to count and sketch those strictly between the bounds."""
        key, low, high = self._terms()
        interior_value = f"if({key} > {low} AND {key} < {high}, {key}, NULL)"
        sketch = (
            f"percentile_approx({interior_value}, {_SKETCH_LEVELS}, {_SKETCH_ACCURACY})"
        )
        return f"struct(count_if({key} <= {low}), count({interior_value}), {sketch}) AS tally"

    def entry(self) -> str:
        """Build SQL that maps a row to its value if in the interval, a placeholder if below it, or null if above."""
        key, low, high = self._terms()
        value = f"if({key} >= {low}, series_{self.series}, NULL)"
        return f"if({key} <= {high}, struct({key} >= {low} AS reached, {value} AS value), NULL)"

    def narrow(self, summary: Row) -> None:
        """Narrow the interval to the bucket containing the position, plus one on each side for sketch error."""
        count_up_to_low, interior_count, edges = summary
        offset = self.position - count_up_to_low
        if offset < 0:
            self.high, self.inside = self.low, 0
        elif offset >= interior_count:
            self.low, self.inside = self.high, 0
        else:
            bucket = offset * _CELLS // interior_count
            self.low, self.high = (
                edges[max(bucket - 1, 0)],
                edges[min(bucket + 2, _CELLS)],
            )
            self.inside = 4 * interior_count / _CELLS


def order_statistics(
    df: DataFrame,
    series: Sequence[Column],
    get_positions: Callable[[list[int]], Sequence[Sequence[int]]],
    max_collected: int = MAX_COLLECTED_VALUES,
) -> tuple[list[int], list[dict[int, float]]]:
    """Find the values at given positions in sorted order, without sorting or shuffling the table.

    ``series`` are numeric expressions of the same type; nulls are ignored. ``get_positions`` takes their non-null
    counts and returns the zero-based positions to look up in each. Returns the counts and, for each series, a mapping
    from position to value.

    Each scan uses a mergeable quantile sketch to narrow the interval around every target value by a factor of about 50.
    Once an interval contains few enough rows, its value counts are collected to determine the exact result.
    """
    values = df.select(*(value.alias(f"series_{i}") for i, value in enumerate(series)))
    summaries = values.selectExpr(
        *(_Bracket(i).tally() for i in range(len(series)))
    ).collect()[0]
    sizes = [size for _, size, _ in summaries]
    brackets = [
        _Bracket(i, pos)
        for i, positions in enumerate(get_positions(sizes))
        for pos in set(positions)
    ]
    for bracket in brackets:
        bracket.narrow(summaries[bracket.series])
    while pending := [
        bracket for bracket in brackets if bracket.inside > max_collected
    ]:
        for bracket, summary in zip(
            pending,
            values.selectExpr(*(bracket.tally() for bracket in pending)).collect()[0],
        ):
            bracket.narrow(summary)

    results: list[dict[int, float]] = [{} for _ in series]
    running_counts = [0] * len(brackets)
    for i, (_, value), row_count in _value_counts(values, brackets) if brackets else []:
        bracket = brackets[i]
        if running_counts[i] <= bracket.position < running_counts[i] + row_count:
            results[bracket.series][bracket.position] = value
        running_counts[i] += row_count
    if sum(map(len, results)) != len(brackets):
        raise RuntimeError(
            "the rows changed between scans; materialise a frame that is not deterministic"
        )
    return sizes, results


def _value_counts(values: DataFrame, brackets: Sequence[_Bracket]) -> list[Row]:
    """Collect sorted counts per bracket: one for all rows below it, then one per distinct value in it."""
    entries = values.selectExpr(
        f"posexplode(array({', '.join(b.entry() for b in brackets)})) AS (bracket, entry)"
    )
    return sorted(
        entries.filter("entry IS NOT NULL")
        .groupBy("bracket", "entry")
        .count()
        .collect()
    )


def exact_quantiles(
    df: DataFrame, column: str, probabilities: Sequence[float]
) -> list[float] | None:
    """Return linearly interpolated quantiles, ignoring nulls and NaNs, or ``None`` if no values remain."""

    def get_bounding_positions(sizes: list[int]) -> list[list[int]]:
        positions = (
            [probability * (sizes[0] - 1) for probability in probabilities]
            if sizes[0]
            else []
        )
        return [
            [
                round_fn(position)
                for position in positions
                for round_fn in (math.floor, math.ceil)
            ]
        ]

    (size,), (values,) = order_statistics(
        df, [nan_to_null(column)], get_bounding_positions
    )
    if not size:
        return None
    positions = [probability * (size - 1) for probability in probabilities]
    return [
        values[math.floor(p)] + (p % 1) * (values[math.ceil(p)] - values[math.floor(p)])
        for p in positions
    ]


def cumulative_value_counts(
    df: DataFrame, group_by: Sequence[str], value: Column | str
) -> DataFrame:
    """Return each group's distinct values with their ``rows``, ``running_rows`` and the group's ``total_rows``.

    Nulls and NaNs are ignored.
    """
    non_null = df.select(*group_by, nan_to_null(value).alias("value")).filter(
        "value IS NOT NULL"
    )
    counts = non_null.groupBy(*group_by, "value").agg(count("*").alias("rows"))
    return with_running_totals(counts, group_by, ["value"], ["rows"])


def quantile_aggregates(probabilities: Mapping[str, float]) -> list[Column]:
    """Build named aggregates for linearly interpolated quantiles over the groups of :func:`cumulative_value_counts`."""
    aggregates = []
    for name, probability in probabilities.items():
        position = f"{probability!r}D * (total_rows - 1)"
        lower, upper = (
            f"min(if(running_rows > {fn}({position}), value, NULL))"
            for fn in ("floor", "ceil")
        )
        aggregates.append(
            expr(f"{lower} + min({position} % 1) * ({upper} - {lower}) AS {name}")
        )
    return aggregates
