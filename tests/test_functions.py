from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, corr

from foresift.functions import numeric, text, time
from foresift.plans.fraud.scoring import risk_band
from foresift.sources.storage import create_small_dataframe
from tests.support import NAN


def evaluate(spark, function, data_type, values):
    return [
        row[0]
        for row in create_small_dataframe(spark, zip(values), f"x {data_type}")
        .select(function("x"))
        .collect()
    ]


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            lambda x: numeric.clip(x, 0.5, 5.0),
            [(0.1, 0.5), (3.0, 3.0), (9.0, 5.0), (None, None), (NAN, None)],
        ),
        (numeric.sigmoid, [(0.0, 0.5), (1e9, 1.0), (None, None)]),
        (numeric.threshold_label, [(0.5, 1), (0.4999, 0), (NAN, None)]),
        (numeric.comparable, [(0.1 + 0.2, 0.3), (1 + 2e-16, 1.0)]),
        (
            risk_band,
            [
                (0.3, "LOW"),
                (0.31, "MEDIUM"),
                (0.7, "MEDIUM"),
                (0.71, "HIGH"),
                (NAN, None),
            ],
        ),
        (time.hour_of_day, [(91800.0, 1.5), (-1800.0, 23.5), (NAN, None)]),
        (
            time.hour_bin,
            [
                (91800.0, 1),
                (-1800.0, 0),
                (-3600.0, 23),
                (3600 * 2.0**80, 2**80 % 24),
                (None, None),
            ],
        ),
    ],
)
def test_numeric_function(spark, function, cases):
    values, expected = zip(*cases)
    assert evaluate(spark, function, "double", values) == list(expected)


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.extract_year,
            [
                ("A (1984) (1999)", 1984),
                ("A (84)", None),
                ("A (١٩٨٤)", None),
                (None, None),
            ],
        ),
        (
            text.clean_title,
            [
                (" A (1984) B (1999)\n", "A B"),
                ("(2000)", ""),
                ("A (12345)", "A (12345)"),
            ],
        ),
        (
            text.split_genres,
            [
                ("A||A", ["A", "", "A"]),
                ("(no genres listed)", []),
                (None, []),
                ("", [""]),
            ],
        ),
        (
            text.normalize_text,
            [("\t É  b ", "É  b".lower()), ("ΟΔΟΣ İ", "ΟΔΟΣ İ".lower())],
        ),
        (
            text.tokens,
            [("It's a_b X 42 né", ["it", "a_b", "42", "né"]), ("cafés", ["cafe"])],
        ),
    ],
)
def test_text_function(spark, function, cases):
    values, expected = zip(*cases)
    assert evaluate(spark, function, "string", values) == list(expected)


def test_clean_title_handles_long_whitespace_runs_in_linear_time(spark):
    padded_title = "a" + " " * 1_000_000 + "b"
    assert evaluate(
        spark, text.clean_title, "string", [f" {padded_title} (1999) "]
    ) == [padded_title]


def test_epoch_seconds_are_parsed_as_utc_regardless_of_session_timezone(spark):
    assert evaluate(spark, time.epoch_to_timestamp, "bigint", [-1, 2**32]) == [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2106, 2, 7, 6, 28, 16),
    ]


def test_seeded_samples_are_uniform_and_independent(spark):
    a = numeric.seeded_uniform("id", "a")
    b = numeric.seeded_uniform("id", "b")
    minimum, maximum, mean, correlation = (
        spark.range(100_000).select(F.min(a), F.max(a), avg(a), corr(a, b)).first()
    )
    assert 0 <= minimum < 0.001 and 0.999 < maximum < 1
    assert mean == pytest.approx(0.5, abs=0.005)
    assert abs(correlation) < 0.015
