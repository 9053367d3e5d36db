"""Test joins, ranking, quantiles and sampling against brute force on skewed data with one hot key."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, nullif, row_number, spark_partition_id

from foresift.operators import cleaning, joins, ordering, quantiles, sampling, scaling
from foresift.sources.storage import materialize, create_small_dataframe
from tests.support import NAN, assert_tables_equal, collect_sorted_rows

ROWS = 6000


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(1)
    table = pa.table(
        {
            "id": 2**60 + rng.permutation(ROWS),
            "key": np.where(rng.random(ROWS) < 0.6, 0, rng.integers(1, 50, ROWS)),
            "x": np.where(rng.random(ROWS) < 0.35, 1.0, rng.lognormal(size=ROWS)),
            "label": (rng.random(ROWS) < 0.03).astype(np.int32),
        }
    )
    return materialize(spark.createDataFrame(table).repartition(5))


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, skewed, how):
    facts_df = skewed.withColumn("key", nullif("key", lit(7)))
    lookup_df = create_small_dataframe(
        spark,
        [(0, "a"), (0, "b"), (3, "c"), (None, "d"), (99, "e")],
        "key int, name string",
    )
    assert_tables_equal(
        joins.join_lookup(facts_df, lookup_df, "key", how),
        facts_df.join(lookup_df, "key", how),
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_salting_spreads_hot_key_across_partitions(spark, skewed):
    joined_df = joins.join_lookup(
        skewed, spark.range(50).toDF("key"), "key"
    ).withColumn("task", spark_partition_id())
    assert (
        materialize(joined_df).filter("key = 0").select("task").distinct().count() > 1
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_chained_salted_joins_compute_input_once(spark, skewed):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    facts_df = skewed.mapInArrow(count_rows, skewed.schema)
    lookup_df = spark.range(50).toDF("key")
    joined_df = joins.join_lookup(
        joins.join_lookup(facts_df, lookup_df, "key", "left"), lookup_df, "key", "left"
    )
    assert len(joined_df.collect()) == rows_read.value == skewed.count()


def test_broadcast_check_uses_data_size_not_row_count(spark):
    large_row_df = spark.range(1).selectExpr(
        "array(struct(repeat('x', 2000) AS text)) AS nested"
    )
    spark.conf.set(joins.BROADCAST_LIMIT_SETTING, 1000)
    try:
        assert not joins.fits_broadcast(large_row_df)
        assert not joins.fits_broadcast(
            spark.range(1).selectExpr("sequence(1, 200) AS numbers")
        )
        assert joins.fits_broadcast(spark.range(100))
    finally:
        spark.conf.unset(joins.BROADCAST_LIMIT_SETTING)


def test_dedup_keeps_first_row_even_with_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(5, 1, 2.0), (3, 1, None), (4, None, 1.0), (9, None, 3.0)],
        "n int, key int, x double",
    )
    assert collect_sorted_rows(cleaning.dedup_keep_first(df, ["key"], "n")) == [
        (3, 1, None),
        (4, None, 1.0),
    ]


def test_defaults_fill_missing_values_and_columns(spark):
    df = create_small_dataframe(spark, [(NAN,), (None,), (2.0,)], "x double")
    assert collect_sorted_rows(cleaning.fill_defaults(df, {"x": 0.0, "y": ""})) == [
        (0.0, ""),
        (0.0, ""),
        (2.0, ""),
    ]


def test_row_numbers_match_global_window(skewed):
    order_by = [desc("x"), "id"]
    expected = skewed.withColumn("n", row_number().over(Window.orderBy(*order_by)))
    assert_tables_equal(ordering.with_row_numbers(skewed, order_by, "n"), expected)


def test_running_totals_match_partitioned_window(skewed):
    window = Window.partitionBy("key")
    expected = skewed.withColumns(
        {
            "running_x": F.sum("x").over(window.orderBy("id")),
            "total_x": F.sum("x").over(window),
        }
    )
    assert_tables_equal(
        ordering.with_running_totals(skewed, ["key"], ["id"], ["x"]).select(
            *expected.columns
        ),
        expected,
    )


@pytest.mark.parametrize("k", [3, 2500])
def test_top_k_per_group(skewed, k):
    order_by = [desc("x"), "id"]
    ranked_df = skewed.withColumn(
        "n", row_number().over(Window.partitionBy("key").orderBy(*order_by))
    )
    assert_tables_equal(
        ordering.top_k_per_group(skewed, ["key"], order_by, k, "n"),
        ranked_df.filter(col("n") <= k),
    )


@pytest.mark.parametrize("column", ["x", "id"])
@pytest.mark.parametrize("max_collected", [0, 50_000])
def test_order_statistics_are_exact(skewed, column, max_collected):
    values = np.sort(skewed.toArrow()[column].to_numpy())
    ranks = [0, 1, 1500, 1999, 3000, 4321, ROWS - 1]
    counts, (actual,) = quantiles.order_statistics(
        skewed, [col(column)], lambda _: [ranks], max_collected
    )
    assert counts == [ROWS]
    assert actual == {rank: values[rank] for rank in ranks}


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        ([1.0, 2.0, 3.0, 10.0, NAN, None], [1.75, 2.5, 4.75]),
        ([4.0], [4.0, 4.0, 4.0]),
        ([NAN], None),
    ],
)
def test_quartiles_are_interpolated(spark, values, expected):
    assert (
        quantiles.exact_quantiles(
            create_small_dataframe(spark, zip(values), "x double"),
            "x",
            [0.25, 0.5, 0.75],
        )
        == expected
    )


@pytest.mark.parametrize("fit", [scaling.fit_minmax, scaling.fit_standard])
def test_constant_column_scales_to_zero(skewed, fit):
    constant_df = skewed.withColumn("x", lit(0.1))
    assert fit(constant_df, ["x"]) == {"x": scaling.Scaling(0.1, 1.0)}
    assert fit(constant_df.limit(0), ["x"]) is None


def test_stratified_split_has_exact_sizes_and_is_independent_of_partitioning(skewed):
    df = skewed.filter("key != 5")
    split_df = sampling.stratified_split(df, "id", "label")
    negatives, positives = sampling.count_rows_per_class(df, "label")
    test_negatives, test_positives = sampling.count_rows_per_class(
        sampling.get_held_out_rows(split_df), "label"
    )
    expected_test_size = math.ceil((negatives + positives) / 5)
    assert test_negatives + test_positives == expected_test_size
    assert test_positives == math.floor(
        expected_test_size * positives / (negatives + positives) + 0.5
    )
    assert_tables_equal(
        sampling.stratified_split(df.repartition(3, "x"), "id", "label"), split_df
    )


@pytest.mark.parametrize(
    ("rows", "training"), [(0, 0), (1, 0), (5, 4), (9, 7), (35, 28)]
)
def test_ordered_split_rounds_down(spark, rows, training):
    split_df = sampling.ordered_split(spark.range(0, 3 * rows, 3), "id")
    assert collect_sorted_rows(sampling.get_train_rows(split_df).select("id")) == [
        (3 * n,) for n in range(training)
    ]


def test_row_sample_has_exact_size_and_is_uniform_and_deterministic(skewed):
    sample_df = sampling.sample_rows(skewed, "id", 3000)
    assert_tables_equal(
        sampling.sample_rows(skewed.repartition(2), "id", 3000), sample_df
    )
    bin_counts = np.bincount((sample_df.toArrow()["id"].to_numpy() - 2**60) * 5 // ROWS)
    assert (
        bin_counts.sum() == 3000 and 540 <= bin_counts.min() and bin_counts.max() <= 660
    )
    assert sampling.sample_rows(skewed, "id", 10 * ROWS).count() == ROWS


def test_entity_sample_keeps_all_rows_of_sampled_keys(skewed):
    row_counts = dict(
        sampling.sample_entities(skewed, "key", 10).groupBy("key").count().collect()
    )
    assert len(row_counts) == 10
    assert row_counts.items() <= dict(skewed.groupBy("key").count().collect()).items()
