"""Test that lookup joins scale the task count with table size, keeping rows per task bounded."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from foresift.operators.joins import join_lookup
from tests.support import assert_tables_equal


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "key", ["id % 1000", "if(id % 5 = 0, 7, nullif(id % 1000, 3))"], ids=["even", "hot"]
)
def test_lookup_join_bounds_rows_per_task(spark, monkeypatch, key):
    monkeypatch.setattr("foresift.sources.storage.ROWS_PER_TASK", 200)
    fact_df = spark.range(4000).selectExpr(f"{key} AS key", "id")
    lookup_df = spark.range(900).selectExpr("id AS key", "-id AS value")
    by_partition = join_lookup(fact_df, lookup_df, "key", "left").groupBy(
        spark_partition_id()
    )
    assert (
        max(
            row.rows
            for row in by_partition.agg(
                count("*").alias("rows"), F.sum("value")
            ).collect()
        )
        <= 3 * 200
    )
    for join_type in ("inner", "left", "left_semi", "left_anti"):
        assert_tables_equal(
            join_lookup(fact_df, lookup_df, "key", join_type),
            fact_df.join(lookup_df, "key", join_type),
        )
