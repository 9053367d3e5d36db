"""Classification, regression and ranking metrics, computed from scored rows rather than models."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bround,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    desc_nulls_first,
    expr,
    inline,
    isnotnull,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from foresift.functions.numeric import COMPARISON_PLACES, ratio_or_zero
from foresift.operators.ordering import top_k_per_group, with_running_totals

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "tn", "fn")


def regression_metrics(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Return one row with ``rows``, ``mse``, ``rmse``, ``mae`` and ``r2``. For a constant target, ``r2`` is 1."""
    error = col(actual) - col(predicted)
    mse = avg(error * error)
    return scored.agg(
        count(error).alias("rows"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(error)).alias("mae"),
        when(F.min(actual) == F.max(actual), 1.0)
        .otherwise(1 - try_divide(mse, var_pop(actual)))
        .alias("r2"),
    )


def to_score_counts(
    scored: DataFrame, by: Sequence[str], score: str, label: str
) -> DataFrame:
    """Convert labelled, scored rows to the classification metrics input: ``score``, ``positives`` and ``negatives``.

    A row in this format may represent any number of examples. A row with a null score and zero counts is a
    placeholder that keeps its group in the output.
    """
    return scored.selectExpr(
        *by,
        f"`{score}` AS score",
        f"bigint(`{label}` = 1) AS positives",
        f"bigint(`{label}` = 0) AS negatives",
    )


def with_classification_ratios(confusion: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts. Each is 0 when its denominator is 0."""
    tp, fp, tn, fn = map(col, CONFUSION_COLUMNS)
    return confusion.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + tn + fn),
            "precision_score": ratio_or_zero(tp, tp + fp),
            "recall_score": ratio_or_zero(tp, tp + fn),
            "f1_score": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def _confusion_counts(predicted_positive: Column) -> list[Column]:
    cases = {
        "tp": (predicted_positive, "positives"),
        "fp": (predicted_positive, "negatives"),
    }
    cases |= {
        "tn": (~predicted_positive, "negatives"),
        "fn": (~predicted_positive, "positives"),
    }
    return [
        F.sum(when(case, col(count_col)).otherwise(0)).alias(name)
        for name, (case, count_col) in cases.items()
    ]


def confusion_matrix(
    score_counts: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts and ratios per group, predicting positive for scores at or above ``threshold``."""
    return with_classification_ratios(
        score_counts.groupBy(*by).agg(*_confusion_counts(col("score") >= threshold))
    )


def evenly_spaced_thresholds(
    low: float = 0.05, high: float = 0.95, steps: int = 100
) -> list[float]:
    return [
        round(low + (high - low) * step / (steps - 1), COMPARISON_PLACES)
        for step in range(steps)
    ]


def sweep_thresholds(
    score_counts: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and ratios per group at each of the ascending ``thresholds``.

    Rows are aggregated once, bucketed by how many thresholds they meet. Each step is derived from the bucket counts.
    """
    bucketizer = Bucketizer(
        splits=[-math.inf, *thresholds, math.inf], inputCol="score", outputCol="reached"
    )
    buckets = (
        bucketizer.transform(score_counts.fillna(0.0, ["score"]))
        .groupBy(*by, "reached")
        .agg(*_sum_class_counts())
    )
    grid = expr(f"array({', '.join(f'{threshold!r}D' for threshold in thresholds)})")
    steps = buckets.select("*", posexplode(grid).alias("step_no", "threshold"))
    counts = steps.groupBy(*by, "step_no", "threshold").agg(
        *_confusion_counts(col("reached") > col("step_no"))
    )
    return with_classification_ratios(counts)


def select_best_threshold(sweep: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the sweep row with the highest F1 per group, breaking ties by the lowest threshold."""
    return top_k_per_group(sweep, by, [desc("f1_score"), "step_no"], 1, "_rank").drop(
        "_rank"
    )


def roc_grid(score_counts: DataFrame, steps: int = 50, places: int = 4) -> DataFrame:
    """Compute rounded false and true positive rates at evenly spaced thresholds from 0 to 1."""
    sweep = sweep_thresholds(
        score_counts, [], [step / (steps - 1) for step in range(steps)]
    )
    return sweep.select(
        "step_no",
        "threshold",
        bround(ratio_or_zero("fp", col("fp") + col("tn")), places).alias("fpr"),
        bround("recall_score", places).alias("tpr"),
    )


def roc_grid_summary(grid: DataFrame, places: int = 4) -> DataFrame:
    """Summarise a :func:`roc_grid` as one row with its rates as arrays in threshold order and the trapezoidal AUC."""
    points = grid.agg(
        sort_array(collect_list(struct("step_no", "fpr", "tpr"))).alias("points")
    )
    # The rates have few decimal places, so decimal arithmetic preserves exact rounding ties that doubles would miss.
    decimal_points = points.selectExpr(
        "points",
        "CAST(points.fpr AS array<decimal(10, 8)>) AS x",
        "CAST(points.tpr AS array<decimal(10, 8)>) AS y",
    )
    trapezoids = "transform(x, (left, i) -> coalesce((get(x, i + 1) - left) * (get(y, i + 1) + y[i]), 0))"
    area = f"aggregate({trapezoids}, CAST(0 AS decimal(20, 16)), (a, b) -> CAST(a + b AS decimal(20, 16)))"
    return decimal_points.selectExpr(
        "points.fpr AS fpr",
        "points.tpr AS tpr",
        f"CAST(bround(abs({area}) / 2, {places}) AS double) AS grid_auc",
    )


def _sum_class_counts() -> list[Column]:
    return [
        F.sum("positives").alias("positives"),
        F.sum("negatives").alias("negatives"),
    ]


def operating_points(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute cumulative ``tp`` and ``fp`` per group at each distinct score, in descending score order.

    ``point_no`` 0 has a null score and no predicted positives. The ROC and precision-recall curves and their areas
    are all derived from this table.
    """
    is_point = isnotnull("score").cast("int").alias("points")
    per_score = score_counts.groupBy(*by, "score").agg(*_sum_class_counts(), is_point)
    cumulative = with_running_totals(
        per_score, by, [desc_nulls_first("score")], ["positives", "negatives", "points"]
    )
    point = "struct(running_points point_no, score, positives, negatives, running_positives tp, running_negatives fp)"
    origin = "struct(0L point_no, double(NULL) score, 0L positives, 0L negatives, 0L tp, 0L fp)"
    is_group_start = "running_points = least(total_points, 1)"
    points_array = f"array_compact(array(if({is_group_start}, {origin}, NULL), if(points = 1, {point}, NULL)))"
    return cumulative.selectExpr(
        *by, "total_positives", "total_negatives", f"inline({points_array})"
    )


def roc_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact ROC curve from :func:`operating_points`. A rate is null when its class is absent."""
    return points.selectExpr(
        *by,
        "point_no",
        "score AS threshold",
        "tp",
        "fp",
        "if(point_no = 0, 0D, try_divide(tp, total_positives)) AS tpr",
        "if(point_no = 0, 0D, try_divide(fp, total_negatives)) AS fpr",
    )


def pr_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return the exact precision-recall curve from :func:`operating_points`, starting at precision 1 and recall 0."""
    return points.selectExpr(
        *by,
        "point_no",
        "score AS threshold",
        "if(point_no = 0, 1D, try_divide(tp, tp + fp)) AS precision_score",
        "if(point_no = 0, 0D, try_divide(tp, total_positives)) AS recall_score",
    )


def evaluate_classifier(
    points: DataFrame, by: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute ROC-AUC, average precision and confusion metrics at ``threshold`` per group of :func:`operating_points`.

    Tied scores get half credit in the AUC, and average precision is a step-wise sum without interpolation.
    """
    # Use decimals: pair counts overflow a bigint on large tables, and exact arithmetic makes equal AUCs compare equal.
    twice_concordant = (
        "sum(CAST(negatives AS decimal(18)) * CAST(2 * tp - positives AS decimal(18)))"
    )
    twice_pairs = "2D * max(total_positives) * max(total_negatives)"
    metrics = points.groupBy(*by).agg(
        expr(f"try_divide(CAST({twice_concordant} AS double), {twice_pairs})").alias(
            "roc_auc"
        ),
        expr(
            "try_divide(sum(positives * try_divide(tp, tp + fp)), max(total_positives))"
        ).alias("avg_precision"),
        *_confusion_counts(col("score") >= threshold),
    )
    return with_classification_ratios(metrics)


def precision_recall_at_k(
    recommendations: DataFrame,
    relevant: DataFrame,
    user: str,
    item: str,
    rank: str,
    cutoffs: Sequence[int] = (5, 10),
) -> DataFrame:
    """Compute precision@k and recall@k for each cutoff, averaged over users with at least one relevant item.

    ``relevant`` must hold distinct (user, item) pairs. Users with few or no recommendations are still included.
    """
    relevant_ranks = relevant.select(user, item).join(
        recommendations.select(user, item, rank), [user, item], "left"
    )
    per_user = relevant_ranks.groupBy(user).agg(
        count("*").alias("liked"),
        *(count_if(col(rank) <= k).alias(f"hits_{k}") for k in cutoffs),
    )
    rows = [
        struct(
            lit(k).alias("k"),
            count("*").alias("user_count"),
            coalesce(F.sum(f"hits_{k}"), lit(0)).alias("hit_count"),
            ratio_or_zero(F.sum(f"hits_{k}"), k * count("*")).alias("precision_at_k"),
            ratio_or_zero(F.sum(col(f"hits_{k}") / col("liked")), count("*")).alias(
                "recall_at_k"
            ),
        )
        for k in cutoffs
    ]
    return per_user.agg(array(*rows).alias("rows")).select(inline("rows"))
