import pytest

from foresift import cli


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda _: spark)


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in cli.get_available_jobs())


def test_passes_options_to_job_and_saves_result(spark, tiny, tmp_path):
    cli.main(["risk_band_summary", tiny, "--threshold", "0", "--result", str(tmp_path)])
    result_df = spark.read.parquet(str(tmp_path / "risk_band_summary" / "1"))
    assert {row.flagged_pct for row in result_df.collect()} == {100.0}
