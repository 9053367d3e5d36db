"""Test that ratings cleaning scales by adding partitions while keeping partition size bounded."""

from pyspark.sql.functions import spark_partition_id

from foresift.plans.movies.ratings import read_clean_ratings
from foresift.plans.movies.sql import RATINGS_CLEAN_SQL
from tests.support import assert_tables_equal, run_sql, write_tables


def test_rows_per_partition_are_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("foresift.sources.storage.ROWS_PER_TASK", 100)
    ratings = [
        (-n, n % 400 or None, n % 3, None if n % 7 == 0 else 3.5, n % 11 or None)
        for n in range(2000)
    ]
    data_dir = write_tables(tmp_path, ratings=ratings)
    clean_df = read_clean_ratings(spark, data_dir)
    assert (
        max(
            size for _, size in clean_df.groupBy(spark_partition_id()).count().collect()
        )
        <= 100
    )
    assert_tables_equal(clean_df, run_sql(RATINGS_CLEAN_SQL, data_dir))
