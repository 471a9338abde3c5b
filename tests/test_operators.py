"""Test the general-purpose operators against brute-force references, including their large-data code paths."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from holdfast.operators import association, cleaning, distributions, profile
from holdfast.operators.encoding import (
    Bins,
    apply_category_codes,
    fit_category_codes,
    count_indicator_columns,
)
from holdfast.operators.joins import (
    fits_broadcast,
    join_lookup,
    materialize_and_measure,
)
from holdfast.operators.metrics import estimate_roc_auc, evaluate, exact_roc_auc
from holdfast.operators.ordering import (
    counter_blocks,
    with_row_index,
    with_preceding_aggregates,
)
from holdfast.operators.quantiles import (
    column_quantiles,
    equal_count_edges,
    exact_quantiles,
    value_counts,
)
from holdfast.runtime import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    collect_bounded,
    materialize_with_aggregates,
    create_small_dataframe,
)
from tests.support import brute_force_roc_auc, assert_same_rows, settings


def make_doubles_df(spark, values):
    return create_small_dataframe(spark, [[value] for value in values], "x double")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_join_lookup_above_broadcast_limit_matches_regular_join(spark, as_if_huge, how):
    keys = (
        ["hot"] * 100
        + ["hot but unknown"] * 60
        + [None] * 50
        + [f"key {n}" for n in range(80)]
    )
    df = create_small_dataframe(spark, enumerate(keys), "id bigint, key string")
    lookup_df = create_small_dataframe(
        spark,
        [("hot", -1)] + [(f"key {n}", n) for n in range(0, 120, 2)],
        "key string, value int",
    )
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_materialize_with_aggregates_runs_in_single_job(spark):
    tracker = spark.sparkContext.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    df, aggregates = materialize_with_aggregates(
        spark.range(0, 100, numPartitions=4), F.count("*"), F.sum("id"), F.max("id")
    )
    assert len(set(tracker.getJobIdsForGroup()) - previous_job_ids) <= 1
    assert aggregates == [100, 4950, 99]
    assert_same_rows(df, spark.range(100))


def test_materialize_and_measure_handles_empty_input_detected_at_planning_or_runtime(
    spark,
):
    ids_df = spark.range(50)
    empty_df = ids_df.where("id % 2 = 3")
    for df in (
        ids_df.limit(0),
        make_doubles_df(spark, []),
        empty_df,
        empty_df.distinct(),
        empty_df.distinct().join(ids_df, "id"),
    ):
        materialized_df, row_count, can_broadcast = materialize_and_measure(df)
        assert (materialized_df.collect(), row_count, can_broadcast) == ([], 0, True)


@pytest.mark.parametrize("limit, fits", [(3000, False), (4000, True)])
def test_nested_values_count_towards_the_broadcast_limit(spark, limit, fits):
    records = [(["x" * 1000, None], {"bytes": b"y" * 2000}), (None, None)]
    df = create_small_dataframe(
        spark, records, "`a.b` array<string>, inner struct<bytes: binary>"
    )
    with settings(spark, {BROADCAST_BYTES_SETTING: str(limit)}):
        assert (
            materialize_and_measure(df)[1:] == (2, fits) and fits_broadcast(df) == fits
        )


def test_join_lookup_keeps_skewed_key_spread_across_partitions(spark, as_if_huge):
    skewed_key = F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id"))
    df = spark.range(0, 4000, numPartitions=4).withColumn("id", skewed_key)
    joined_df = join_lookup(df, spark.range(-1, 4000), ["id"]).withColumn(
        "task", F.spark_partition_id()
    )
    assert len({row.task for row in joined_df.collect() if row.id == -1}) == 4


def test_preceding_sum_and_max_span_block_boundaries(spark):
    rng = random.Random(1)
    numbers = list(
        itertools.accumulate(rng.choices([1, 1, 2**14, 2**34], k=300), initial=-(2**38))
    )
    records = [
        (rng.choice("aab"), number, rng.choice([None, rng.randint(-9, 99)]))
        for number in numbers
    ]
    df = create_small_dataframe(
        spark, records, "key string, number bigint, value bigint"
    )
    value = F.col("value")
    result_df = with_preceding_aggregates(
        df,
        ["key"],
        ["number"],
        counter_blocks("number"),
        {"total": value},
        {"best": value},
    )
    for row in result_df.collect():
        preceding_values = [
            v
            for key, number, v in records
            if key == row.key and number < row.number and v is not None
        ]
        assert (row.total, row.best) == (
            sum(preceding_values),
            max(preceding_values, default=None),
        )


def test_row_index_is_contiguous_for_large_group(spark, as_if_huge):
    words = [f"same long prefix {n}" for n in range(300)]
    df = create_small_dataframe(
        spark,
        [("large", word) for word in words] + [("small", "z")],
        "key string, word string",
    )
    row_indices = {
        (row.key, row.word): row.n
        for row in with_row_index(df, ["key"], "word", "n").collect()
    }
    assert row_indices == {
        ("large", word): n for n, word in enumerate(sorted(words))
    } | {("small", "z"): 0}


def test_quantiles_match_numpy_for_clustered_and_dispersed_values(spark, as_if_huge):
    rng = np.random.default_rng(2)
    groups = {
        "crowded": 1e9 + rng.random(500),
        "scattered": rng.normal(size=500) * 10.0 ** rng.integers(-30, 30, 500),
        "tied": np.repeat([-0.0, 0.0, 3.0], [40, 90, 131]),
        "pair": np.array([1.0, 2.0]),
    }
    df = create_small_dataframe(
        spark,
        [(key, x) for key, xs in groups.items() for x in xs.tolist()],
        "key string, x double",
    )
    probabilities = {"lowest": 0, "q1": 0.25, "median": 0.5, "highest": 1}
    quantiles_df = exact_quantiles(
        value_counts(df, ["key"], "x"), ["key"], probabilities
    )
    assert_same_rows(
        column_quantiles(df, ["x"], probabilities, ["key"]).drop("column_name"),
        quantiles_df,
        tolerance=0,
    )
    for row in quantiles_df.collect():
        assert row.value_count == len(groups[row.key])
        assert list(row[2:]) == pytest.approx(
            np.quantile(groups[row.key], list(probabilities.values())), rel=1e-14
        )


@pytest.mark.parametrize("shape", ["spread", "crowded", "squeezed by an outlier"])
def test_bin_edges_are_independent_of_rows_per_task(spark, shape):
    samples = np.random.default_rng(5).random(3200)
    values = {
        "spread": np.append(-np.log(samples[1:]), 1e12),
        "crowded": 1000 + 20 * samples,
        "squeezed by an outlier": np.append(
            (100 * samples[1:] + 1e12) / (100 + 1e12), 0.0
        ),
    }[shape]
    for limit in ("100", "250000"):
        with settings(spark, {ROWS_PER_TASK_SETTING: limit}):
            edges = (
                equal_count_edges(make_doubles_df(spark, values.tolist()), ["x"], 32)
                .first()
                .edges
            )
        assert edges == list(
            np.sort(values)[99:-1:100] / 2 + np.sort(values)[100::100] / 2
        )


def test_crosstab_is_complete_for_high_cardinality_labels(spark):
    df = spark.range(10_001).selectExpr(
        "id % 3 AS plan", "concat('note ', id) AS label"
    )
    crosstab_pdf = association.crosstab(df, "plan", "label").toPandas()
    assert (
        len(crosstab_pdf.drop_duplicates(["plan", "label"])),
        crosstab_pdf.row_count.sum(),
    ) == (30_003, 10_001)
    assert list(crosstab_pdf.groupby("plan").row_share.sum()) == pytest.approx(
        [1, 1, 1]
    )


def test_profiles_include_empty_columns(spark):
    empty_df = create_small_dataframe(spark, [], "x double, word string")
    assert tuple(profile.describe_numeric(empty_df, ["x"]).first()) == (
        "x",
        0,
        *[None] * 7,
    )
    assert tuple(profile.describe_numbers_approximately(empty_df, ["x"]).first()) == (
        "x",
        0,
        *[None] * 6,
    )
    assert tuple(profile.describe_text(empty_df, ["word"]).first()) == (
        "word",
        0,
        0,
        None,
        None,
    )
    assert tuple(profile.estimate_distinct(empty_df, ["word"]).first()) == (
        "word",
        0,
        0,
    )


def test_columns_are_listed_with_their_types(spark):
    df = create_small_dataframe(spark, [], "id string, n int, flag boolean, x double")
    assert [tuple(row) for row in profile.column_types(df).collect()][:2] == [
        (1, "id", "string"),
        (2, "n", "int"),
    ]


def test_scaling_maps_constant_column_to_zero_and_does_not_clip(spark):
    train_df = create_small_dataframe(
        spark, [(1.0, 5.0), (2.0, 5.0), (None, None)], "x double, same double"
    )
    fitted_stats = cleaning.fit_numeric_stats(train_df, ["x", "same"])
    test_df = create_small_dataframe(spark, [(None, None), (4.0, 9.0)], train_df.schema)
    scaled_df = cleaning.impute_and_scale(
        test_df, fitted_stats, ["x", "same"], ["x", "same"]
    )
    assert [tuple(row) for row in scaled_df.collect()] == [(0.5, 0.0), (3.0, 0.0)]


def test_require_no_nulls_raises_when_null_is_read(spark):
    df = create_small_dataframe(
        spark, [(1.0, "a"), (2.0, None)], "x double, word string"
    )
    with pytest.raises(Exception, match="values are still missing in: word"):
        cleaning.require_no_nulls(df).collect()


def test_bins_include_their_upper_edge(spark):
    bins = Bins((-1, 12, 36), ("low", "high")).divided_by(72)
    df = make_doubles_df(
        spark, [-1 / 72, 0.0, 12 / 72 + 1e-14, 13 / 72, 0.5, 0.6, None]
    )
    assert [row[0] for row in df.select(bins.label_of(F.col("x"))).collect()] == [
        None,
        "low",
        "low",
        "high",
        "high",
        None,
        None,
    ]


def test_category_codes_use_code_point_order_and_map_unseen_values_to_null(spark):
    train_df = create_small_dataframe(
        spark, [["b"], ["\U0001f600"], ["B"], ["\uff5e"], [None], ["b"]], "word string"
    )
    test_df = train_df.union(create_small_dataframe(spark, [["unseen"]], "word string"))
    fitted_codes = fit_category_codes(train_df, ["word"])
    codes = dict(apply_category_codes(test_df, fitted_codes, ["word"]).collect())
    assert codes == {
        "B": 0,
        "b": 1,
        "\uff5e": 2,
        "\U0001f600": 3,
        None: None,
        "unseen": None,
    }
    assert count_indicator_columns(fitted_codes) == {"word": 3}


def test_correlation_handles_large_offsets_and_constant_columns(spark):
    rng = np.random.default_rng(3)
    x, noise = rng.random(200), rng.random(200)
    records = zip((x + 1e9).tolist(), (x + noise).tolist(), [0.1] * 200)
    df = create_small_dataframe(spark, records, "x double, y double, c double")
    actual = {
        row[:2]: row.correlation
        for row in association.correlations(df, ["x", "y", "c"]).collect()
    }
    assert (
        actual["x", "y"]
        == actual["y", "x"]
        == pytest.approx(np.corrcoef(x, x + noise)[0, 1], abs=1e-6)
    )
    assert (actual["x", "x"], actual["x", "c"], actual["c", "c"]) == (1.0, None, None)


def test_yates_correction_applies_to_two_by_two_tables(spark):
    cells = {("a", "Yes"): 20, ("a", "No"): 10, ("b", "Yes"): 8, ("b", "No"): 22}
    df = create_small_dataframe(
        spark,
        [cell for cell, count in cells.items() for _ in range(count)],
        "x string, y string",
    )
    statistic = 60 * (abs(20 * 22 - 10 * 8) - 30) ** 2 / (30 * 30 * 28 * 32)
    expected = (60, 1, statistic, math.erfc(math.sqrt(statistic / 2)))
    assert tuple(association.chi_square(df, "x", "y").first()) == pytest.approx(
        expected, abs=1e-6
    )


def test_distributions_handle_constant_and_all_null_columns(spark):
    constant_df = make_doubles_df(spark, [7.0, 7.0])
    null_df = make_doubles_df(spark, [None])
    bins = distributions.histogram(constant_df, "x").orderBy("bin_no").collect()
    assert (bins[0].bin_start, bins[-1].bin_end, bins[15].row_count) == (6.5, 7.5, 2)
    assert distributions.histogram(null_df, "x").isEmpty()
    assert distributions.density_curve(constant_df, "x", "at").isEmpty()
    assert distributions.density_curve(null_df, "x", "at").isEmpty()


def test_roc_auc_matches_pairwise_brute_force(spark):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 400)
    noisy_scores = (rng.random(400) + labels / 2) / 1.5
    groups = {
        "plain": noisy_scores,
        "tied": noisy_scores.round(1),
        "crowded": 0.9 + noisy_scores * 1e-9,
        "tiny": noisy_scores**200,
    }
    records = [
        (key, *row)
        for key, scores in groups.items()
        for row in zip(labels.tolist(), scores.tolist())
    ]
    scores_df = create_small_dataframe(
        spark,
        [*records, ("one class", 1, 0.5)],
        "key string, actual int, probability double",
    )
    expected = {
        key: brute_force_roc_auc(labels, values) for key, values in groups.items()
    } | {"one class": None}

    def collect_auc_by_key(result_df):
        return {row.key: row.roc_auc for row in result_df.collect()}

    assert collect_auc_by_key(exact_roc_auc(scores_df, ["key"])) == pytest.approx(
        expected, abs=1e-15
    )
    assert collect_auc_by_key(evaluate(scores_df, ["key"])) == pytest.approx(
        expected, abs=5.001e-5
    )
    assert collect_auc_by_key(
        estimate_roc_auc(scores_df, ["key"], 0.002)
    ) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("limit, buckets", [(1000, 2**18), (20, 2**18), (200, 3)])
def test_passing_group_sizes_does_not_change_metrics(
    spark, monkeypatch, limit, buckets
):
    monkeypatch.setattr("holdfast.operators.joins._GROUP_BUCKETS", buckets)
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 300)
    noisy_scores = (rng.random(300) + labels / 2) / 1.5
    groups = {
        "plain": noisy_scores,
        "tied": noisy_scores.round(1),
        "crowded": 0.9 + noisy_scores * 1e-9,
        None: noisy_scores.round(2),
    }
    records = [
        (key, *row)
        for key, scores in groups.items()
        for row in zip(labels.tolist(), scores.tolist())
    ]
    edge_case_scores = [None, math.nan, math.inf, -0.5, -0.0, 0.0, 5e-324, 0.5, 1.0]
    records += [
        ("odd", rng.choice([0, 0, 1, 1, 2, None]), rng.choice(edge_case_scores))
        for _ in range(150)
    ]
    records += [("one class", 1, 0.5), ("no score", 1, None)]
    scores_df = create_small_dataframe(
        spark, records, "key string, actual int, probability double"
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: str(limit)}):
        assert_same_rows(
            evaluate(scores_df, ["key"], scores_df.groupBy("key").count()),
            evaluate(scores_df, ["key"]),
            0,
        )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 2 things"):
        collect_bounded(spark.range(3), 2, "things")
