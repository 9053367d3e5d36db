"""Exploratory data analysis of labelled payments and the distribution of fraud."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    row_number,
    try_divide,
    when,
)

from foresift.functions.numeric import clip, nan_to_null, percent
from foresift.functions.time import HOURS_PER_DAY, elapsed_hours, hour_bin
from foresift.operators import profile
from foresift.operators.cleaning import filter_labelled, round_columns
from foresift.operators.ordering import top_rows
from foresift.operators.quantiles import exact_quantiles
from foresift.plans.fraud.features import LABEL
from foresift.session import run_concurrently
from foresift.sources.tables import COMPONENTS, PAYMENT_COLUMNS, read_table
from foresift.sources.workspace import Workspace

AMOUNT_BINS = 60
HOUR_BINS = 48
COMPONENT_BINS = 40
KEY_COMPONENTS = ("v1", "v2", "v3", "v4")
CORRELATED_COLUMNS = (
    "v1",
    "v2",
    "v3",
    "v4",
    "v10",
    "v12",
    "v14",
    "v17",
    "amount",
    LABEL,
)
BOXPLOT_CAP = 2000.0
LOWEST_FRAUD_HOUR_COUNT = 3


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def summarize_payments(payments: DataFrame) -> DataFrame:
    return profile.table_profile(payments.drop("row_id"), LABEL).select(
        "row_count",
        "column_count",
        "missing_cells",
        col("negatives").alias("legit_rows"),
        col("positives").alias("fraud_rows"),
        percent("positives", "row_count").alias("fraud_pct"),
        expr("negatives DIV nullif(positives, 0)").alias("imbalance_ratio"),
    )


def amount_statistics(payments: DataFrame) -> DataFrame:
    stat_names = ("mean", "std", "min", "q1", "median", "q3", "max")
    return round_columns(profile.group_describe(payments, [LABEL], "amount"), 2).select(
        LABEL,
        col("rows").alias("class_rows"),
        percent("rows", lit(payments.count())).alias("class_pct"),
        col("count").alias("amount_count"),
        *(col(name).alias(f"{name}_amount") for name in stat_names),
    )


def payment_histograms(payments: DataFrame) -> DataFrame:
    charts = [("amount", label, col("amount"), AMOUNT_BINS) for label in (0, 1)]
    charts += [
        ("hours", label, elapsed_hours("elapsed_s"), HOUR_BINS) for label in (0, 1)
    ]
    charts += [(name, 1, col(name), COMPONENT_BINS) for name in KEY_COMPONENTS]
    series = [
        profile.Series(when(col(LABEL) == label, value), bins)
        for _, label, value, bins in charts
    ]
    return profile.histograms(payments, series).select(
        lit([chart[0] for chart in charts])[col("series_no")].alias("series"),
        lit([chart[1] for chart in charts])[col("series_no")].alias(LABEL),
        "bin_no",
        "range_lo",
        "range_hi",
        "row_count",
        "density",
    )


def amount_boxplot_stats(payments: DataFrame) -> DataFrame:
    stats = profile.boxplot_stats(
        filter_labelled(payments, LABEL), [LABEL], clip("amount", high=BOXPLOT_CAP)
    )
    return stats.selectExpr(
        LABEL,
        "count AS amount_count",
        "q1",
        "q2",
        "q3",
        "whisker_lo",
        "whisker_hi",
        "outlier_count",
    )


def fraud_eda_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report table size, missing values and class balance, and write the tables for the EDA dashboard."""
    payments = _read_payments(spark, data_dir)
    workspace = Workspace.at(spark, output)
    summary, *_ = run_concurrently(
        spark,
        lambda: workspace.save("overview", summarize_payments(payments)),
        lambda: workspace.save("amount_stats_by_class", amount_statistics(payments)),
        lambda: workspace.save("histograms", payment_histograms(payments)),
        lambda: workspace.save("amount_boxplot", amount_boxplot_stats(payments)),
        lambda: workspace.save(
            "correlations", profile.correlations(payments, CORRELATED_COLUMNS)
        ),
    )
    return summary


def transaction_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing count, distinct count and range of each payment column."""
    return profile.column_profile(
        _read_payments(spark, data_dir), [*PAYMENT_COLUMNS, LABEL]
    )


def amount_stats_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts per class: count, mean, standard deviation, range and exact quartiles."""
    return amount_statistics(_read_payments(spark, data_dir))


def fraud_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of amount and elapsed hours per class, and of four key components for the fraud class."""
    return payment_histograms(_read_payments(spark, data_dir))


def amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quartiles, whiskers and the outlier count per class, with amounts capped at 2000."""
    return amount_boxplot_stats(_read_payments(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between eight components, the amount and the label."""
    return profile.correlations(_read_payments(spark, data_dir), CORRELATED_COLUMNS)


def feature_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of every feature in one scan, with at most 0.1% rank error."""
    return profile.approximate_percentiles(
        _read_payments(spark, data_dir), [*COMPONENTS, "amount"], (25, 50, 75, 90)
    )


def tail_risk_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift in fraud rate for amounts above the 90th percentile, relative to the overall rate."""
    payments = _read_payments(spark, data_dir)
    (cutoff,) = exact_quantiles(payments, "amount", [0.9]) or [None]
    p90 = lit(cutoff).cast("double")
    in_tail = nan_to_null("amount") > p90
    is_fraud = col(LABEL) == 1
    rates = filter_labelled(payments, LABEL).agg(
        p90.alias("amount_p90"),
        count_if(in_tail).alias("tail_rows"),
        percent(count_if(in_tail & is_fraud), count_if(in_tail)).alias(
            "tail_fraud_pct"
        ),
        percent(count_if(is_fraud), count("*")).alias("overall_fraud_pct"),
    )
    return rates.withColumn("lift", try_divide("tail_fraud_pct", "overall_fraud_pct"))


def hourly_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rate per hour of day, marking the peak and the three lowest. Ties go to the earlier hour."""
    payment_hours = (
        filter_labelled(_read_payments(spark, data_dir), LABEL)
        .select(hour_bin("elapsed_s").alias("hour_bin"), LABEL)
        .dropna()
    )
    counts = payment_hours.groupBy("hour_bin").agg(
        count("*").alias("txn_count"), F.sum(LABEL).alias("fraud_count")
    )
    rates = counts.withColumn("fraud_pct", percent("fraud_count", "txn_count"))
    ranked = top_rows(rates, ["fraud_pct", "hour_bin"], HOURS_PER_DAY, "from_lowest")
    return ranked.select(
        *rates.columns,
        (row_number().over(Window.orderBy(desc("fraud_pct"), "hour_bin")) == 1).alias(
            "is_peak"
        ),
        when(col("from_lowest") <= LOWEST_FRAUD_HOUR_COUNT, col("from_lowest")).alias(
            "low_rank"
        ),
    )
