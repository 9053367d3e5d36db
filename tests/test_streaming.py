"""Test that each stream's final result matches its reference SQL regardless of file boundaries or crashes."""

import shutil

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.types import StructType

from foresift import streaming
from foresift.plans.movies.sql import RATINGS_CLEAN_SQL
from foresift.sources.workspace import Workspace
from foresift.streaming import sql
from foresift.streaming.ratings import read_clean_ratings
from tests.support import assert_tables_equal, run_sql, stored, write_tables


def run_stream_with_crash(job, table_name, tmp_path, source_dir):
    """Stream the table as three files, simulating a crash between the second batch's write and its commit."""
    data_dir = tmp_path / "data"
    output_dir = tmp_path / "output"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{table_name}.parquet")
    )
    (data_dir / f"{table_name}.parquet").mkdir()
    source_table = stored(source_dir, table_name)
    parts = [
        source_table.take(indices)
        for indices in np.array_split(np.arange(source_table.num_rows), 3)
    ]

    for i in (0, 1):
        pq.write_table(parts[i], data_dir / f"{table_name}.parquet" / f"{i}.parquet")
    job(data_dir=str(data_dir), output=str(output_dir), files_per_batch=1)
    (commits_dir,) = output_dir.glob("progress/*/commits")
    (commits_dir / "1").unlink()
    (commits_dir / ".1.crc").unlink()

    pq.write_table(parts[2], data_dir / f"{table_name}.parquet" / "2.parquet")
    return job(data_dir=str(data_dir), output=str(output_dir))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (streaming.fraud_stream_score, sql.FRAUD_STREAM_SCORE_SQL),
        (streaming.stream_score_summary, sql.STREAM_SCORE_SUMMARY_SQL),
    ],
    ids=["scores", "hourly totals"],
)
def test_payments_are_processed_exactly_once(spark, odd, tmp_path, job, statement):
    result = run_stream_with_crash(
        lambda **options: job(spark, **options), "incoming_transactions", tmp_path, odd
    )
    assert_tables_equal(result, run_sql(statement, odd))


def test_late_arriving_first_rating_retracts_its_duplicate(spark, odd, tmp_path):
    def run_job(**options):
        return streaming.stream_movie_rating_stats(spark, **options)

    assert_tables_equal(
        run_stream_with_crash(run_job, "ratings", tmp_path, odd),
        run_sql(sql.STREAM_MOVIE_RATING_STATS_SQL, odd),
    )
    workspace = Workspace(spark, str(tmp_path / "output"))
    assert list(tmp_path.glob("output/progress/*/state/*/*/*.changelog"))
    changes_df = workspace.load_batches(
        "rating_changes", StructType.fromDDL("change int")
    )
    assert not changes_df.filter("change = -1").isEmpty()
    assert_tables_equal(read_clean_ratings(workspace), run_sql(RATINGS_CLEAN_SQL, odd))


def test_large_ids_keep_precision_when_most_rows_emit_no_changes(spark, tmp_path):
    large_id = 2**62 + 1
    ratings = [
        (large_id + n, large_id + 1000 * n, -large_id, None if n else 4.0, 0)
        for n in range(60)
    ]
    data_dir = write_tables(tmp_path / "data", ratings=ratings)
    output_dir = str(tmp_path / "output")
    assert streaming.stream_movie_rating_stats(
        spark, data_dir, output_dir
    ).collect() == [(-large_id, 1, 4.0, None)]
    assert_tables_equal(
        read_clean_ratings(Workspace(spark, output_dir)),
        run_sql(RATINGS_CLEAN_SQL, data_dir),
    )


def test_scoring_is_deferred_until_model_is_deployed(spark, odd, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        incoming_transactions=stored(odd, "incoming_transactions"),
        deployed_models=[],
    )
    output_dir = str(tmp_path / "output")
    assert streaming.fraud_stream_score(spark, data_dir, output_dir).isEmpty()
    assert streaming.stream_score_summary(spark, data_dir, output_dir).isEmpty()
    write_tables(tmp_path / "data", deployed_models=stored(odd, "deployed_models"))
    assert_tables_equal(
        streaming.fraud_stream_score(spark, data_dir, output_dir),
        run_sql(sql.FRAUD_STREAM_SCORE_SQL, odd),
    )
