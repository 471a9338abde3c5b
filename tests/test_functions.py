"""Test column expressions on edge cases where they differ from the closest Spark built-in."""

import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.functions import csv_text, draws, log_text, numbers, times
from holdfast.runtime import create_small_dataframe
from tests.support import settings


def evaluate_expression(spark, expression, data_type, values):
    df = create_small_dataframe(spark, [[value] for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expression(F.col("x"))).collect()]


def test_parse_decimal_accepts_only_ascii_decimals(spark):
    valid = {
        " 312.4 ": 312.4,
        ".5": 0.5,
        "905.": 905.0,
        "+640": 640.0,
        "-18.75": -18.75,
        "1.25e3": 1250.0,
    }
    invalid = [
        "41d",
        "2F",
        "1_000",
        "1,204.50",
        "0x1F",
        "inf",
        "NaN",
        "1e999",
        "",
        " ",
        ".",
        "1\n",
        "\uff11",
        None,
    ]
    assert evaluate_expression(spark, numbers.parse_decimal, "string", valid) == list(
        valid.values()
    )
    assert evaluate_expression(spark, numbers.parse_decimal, "string", invalid) == [
        None
    ] * len(invalid)


def test_fraction_rounding_is_exact_for_large_counts(spark):
    large_count = 10**17
    df = create_small_dataframe(
        spark,
        [(1, 32), (large_count, 32 * large_count + 1), (0, 5), (1, 0)],
        "above bigint, below bigint",
    )
    rounded = df.select(
        numbers.rounded_fraction(F.col("above"), F.col("below"), 4)
    ).collect()
    assert [row[0] for row in rounded] == [0.0313, 0.0312, 0.0, None]


def test_log_scale_buckets_are_monotonic(spark):
    magnitudes = [
        5e-324,
        1e-300,
        0.1,
        1.0,
        math.nextafter(1.0, 2),
        1.001,
        2.0,
        1e9,
        1.7e308,
    ]
    values = [-value for value in reversed(magnitudes)] + [0.0] + magnitudes
    buckets = evaluate_expression(
        spark, lambda value: numbers.log_scale_bucket(value, 2**40), "double", values
    )
    assert buckets == sorted(buckets)
    assert len(set(buckets)) >= len(values) - 2


@pytest.mark.parametrize(
    "dof, closed_form",
    [(1, lambda x: math.erfc(math.sqrt(x / 2))), (2, lambda x: math.exp(-x / 2))],
)
def test_chi_square_tail(spark, dof, closed_form):
    statistics = [0.0, 0.3, 3.841, 50.0, 1e12]
    p_values = evaluate_expression(
        spark,
        lambda value: numbers.chi_square_tail(value, F.lit(dof)),
        "double",
        statistics,
    )
    assert p_values == pytest.approx(
        [closed_form(value) for value in statistics], abs=1e-12
    )


def test_time_functions_ignore_session_timezone(spark):
    dst_gap_time = datetime(2024, 3, 10, 2, 30, 0, 123456)
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        timestamp = times.time_literal(dst_gap_time)
        hour_before = times.time_literal(dst_gap_time.replace(hour=1))
        instant = F.lit(f"{dst_gap_time}Z").cast("timestamp")
        df = spark.range(1).select(
            times.as_utc(instant), times.seconds_between(hour_before, timestamp)
        )
        assert tuple(df.first()) == (dst_gap_time, 3600)


def test_splits_and_counts_csv_fields(spark):
    lines = {
        'a,"b,""c""",': ["a", 'b,"c"', ""],
        '""': [""],
        " a , b": [" a ", " b"],
        ",": ["", ""],
    }
    assert evaluate_expression(spark, csv_text.split_fields, "string", lines) == list(
        lines.values()
    )
    assert evaluate_expression(spark, csv_text.field_count, "string", lines) == [
        len(fields) for fields in lines.values()
    ]


def test_detects_malformed_quoting_at_any_line_length(spark):
    long_field = '"' + 'a""' * 200_000
    lines = [
        'a"b',
        '"a"b',
        '"a',
        ' "a"',
        long_field,
        long_field + '"',
        '"a",' * 100_000,
    ]
    assert (
        evaluate_expression(spark, csv_text.is_well_quoted, "string", lines)
        == [False] * 5 + [True] * 2
    )


def test_formatted_log_line_round_trips(spark):
    timestamp = datetime(2024, 2, 29, 23, 59, 59, 7000)
    line = log_text.format_line(timestamp, "ERROR", "EDA: a | b")
    parsers = [log_text.stamp_time, log_text.level_of, log_text.message_of]
    assert [
        evaluate_expression(spark, parser, "string", [line])[0] for parser in parsers
    ] == [timestamp, "ERROR", "EDA: a | b"]


def test_random_draws_match_distributions_and_are_independent(spark):
    key = F.col("id")
    samples = (
        spark.range(40_000)
        .select(
            draws.uniform(key, 1, "a").alias("a"),
            draws.uniform(key, 1, "b").alias("b"),
            draws.uniform(key, 2, "a").alias("other_seed"),
            draws.normal(key, 1, "c", 50).alias("normal"),
            draws.weighted_choice(
                draws.uniform(key, 1, "d"), {0: 0.2, 1: 0.5, 2: 0.3}
            ).alias("choice"),
        )
        .toPandas()
    )
    assert np.histogram(samples.a, 10, (0, 1))[0] / len(samples) == pytest.approx(
        [0.1] * 10, abs=0.01
    )
    assert (samples.normal.mean(), samples.normal.std()) == pytest.approx(
        (0, 50), abs=1
    )
    assert np.bincount(samples.choice) / len(samples) == pytest.approx(
        [0.2, 0.5, 0.3], abs=0.01
    )
    assert np.abs(samples.corr().to_numpy() - np.eye(5)).max() < 0.02
