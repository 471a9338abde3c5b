"""Test both classifiers against brute-force references, against MLlib and on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from holdfast.models import forest, newton, serving, trees
from holdfast.models.cells import BINS, Cells
from holdfast.models.groups import SizedGroups
from holdfast.models.logistic import (
    INTERCEPT,
    fit_and_score_sparse,
    fit_logistic,
    fit_logistic_per_group,
)
from holdfast.runtime import ROWS_PER_TASK_SETTING, materialize_with_aggregates
from tests.support import (
    SMALL_FOREST,
    brute_force_roc_auc,
    assert_same_rows,
    brute_force_logistic,
    feature_arrays,
    logistic_probability,
    settings,
    brute_force_forest_probability,
)

FEATURE_NAMES = ["signal", "noise", "flag", "constant"]


def make_synthetic_data(num_rows, seed, slope=6.0, offset=-3.0):
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(
        {"signal": rng.random(num_rows), "noise": rng.random(num_rows), "constant": 1.0}
    )
    pdf["flag"] = rng.integers(0, 2, num_rows).astype(float)
    pdf["label"] = (
        rng.random(num_rows) < 1 / (1 + np.exp(-offset - slope * pdf.signal))
    ).astype(int)
    return pdf


def aggregate_to_cells(pdf, group_cols=FEATURE_NAMES):
    counts = pdf.groupby(group_cols, sort=False).label.agg(rows="size", churners="sum")
    return pa.Table.from_pandas(counts.reset_index())


def get_weights(model):
    return (
        model.set_index("feature_name").weight[[INTERCEPT, *FEATURE_NAMES]].to_numpy()
    )


@pytest.fixture
def grouped():
    """Return one group that fits in a task under low row limits and two that do not, one with an inverted signal."""
    groups = {
        -1: make_synthetic_data(35, 1),
        2: make_synthetic_data(400, 2),
        2**40: make_synthetic_data(300, 3, slope=-6.0, offset=3.0),
    }
    pdf = pd.concat(
        [group_pdf.assign(group=key) for key, group_pdf in groups.items()],
        ignore_index=True,
    )
    return pdf.reset_index(names="row_id")


def test_logistic_fit_matches_brute_force_and_mllib(spark):
    pdf = make_synthetic_data(2000, 0)
    df = spark.createDataFrame(pdf).repartition(5)
    model = fit_logistic(df, FEATURE_NAMES).toPandas()
    assert model.converged.all()
    assert get_weights(model) == pytest.approx(
        brute_force_logistic(*feature_arrays(pdf, FEATURE_NAMES)), abs=1e-10
    )

    mllib = LogisticRegression(regParam=1 / len(pdf), standardization=False, tol=1e-8)
    mllib = mllib.fit(
        VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features").transform(df)
    )
    assert get_weights(model) == pytest.approx(
        [mllib.intercept, *mllib.coefficients], abs=1e-4
    )


def test_mllib_scoring_works_after_materialize_with_aggregates(spark):
    df, (row_count,) = materialize_with_aggregates(
        spark.createDataFrame(make_synthetic_data(50, 0)), F.count("*")
    )
    assembled_df = VectorAssembler(
        inputCols=FEATURE_NAMES, outputCol="features"
    ).transform(df)
    assert (
        len(
            LogisticRegression(maxIter=2)
            .fit(assembled_df)
            .transform(assembled_df)
            .collect()
        )
        == row_count
        == 50
    )


def test_logistic_fit_reports_non_convergence_at_max_iterations(spark):
    assert (
        not fit_logistic(
            spark.createDataFrame(make_synthetic_data(100, 0)),
            FEATURE_NAMES,
            max_iterations=2,
        )
        .first()
        .converged
    )


def test_newton_converges_on_separable_data_with_extreme_feature_scales():
    features = np.array([[-5e4, 0.0], [-1.0, 1.0], [1.0, 1.0], [2.0, 0.0], [9e5, 1.0]])
    labels = np.array([0, 0, 1, 1, 1])
    weights, converged = newton.minimise(
        lambda trial: newton.loss_terms(features, labels, trial[0])[None], 1, 3, 1000
    )
    gradient = newton.loss_terms(features, labels, weights[0])[1:4] + [
        0,
        *weights[0, 1:],
    ]
    assert converged.all() and np.abs(gradient).max() < 1e-8


def test_newton_handles_large_constant_feature():
    signal, labels = feature_arrays(make_synthetic_data(200, 1), ["signal"])
    features = np.column_stack([signal, np.full(200, 2.0**60)])
    weights, _ = newton.minimise(
        lambda trial: newton.loss_terms(features, labels, trial[0])[None], 1, 3, 100
    )
    expected = logistic_probability(brute_force_logistic(signal, labels), signal)
    assert logistic_probability(weights[0], features) == pytest.approx(
        expected, abs=1e-6
    )


def test_group_batches_include_each_large_group_once(spark, grouped, as_if_huge):
    groups = SizedGroups.of(spark.createDataFrame(grouped), "group")
    assert [(keys, batch_df.count()) for keys, batch_df in groups.waves(1)] == [
        ([2], 400),
        ([2**40], 300),
    ]
    assert [(keys, batch_df.count()) for keys, batch_df in groups.waves(5)] == [
        ([2, 2**40], 700)
    ]


def test_per_group_logistic_matches_brute_force_for_small_and_large_groups(
    spark, grouped, as_if_huge
):
    df = spark.createDataFrame(grouped)
    assert SizedGroups.of(df, "group").large_keys == [2, 2**40]
    models = fit_logistic_per_group(df, "group", FEATURE_NAMES)
    models_pdf = models.toPandas()
    scores = serving.score_logistic_per_group(
        df, models, "group", FEATURE_NAMES
    ).toPandas()
    for key, group_pdf in scores.groupby("group"):
        features, labels = feature_arrays(group_pdf, FEATURE_NAMES)
        expected = brute_force_logistic(features, labels)
        assert get_weights(models_pdf[models_pdf.group == key]) == pytest.approx(
            expected, abs=1e-10
        )
        assert group_pdf.probability.to_numpy() == pytest.approx(
            logistic_probability(expected, features)
        )


def test_per_group_forest_fits_and_scores_small_and_large_groups(
    spark, grouped, as_if_huge
):
    df = spark.createDataFrame(grouped)
    models = forest.fit_forest_per_group(df, "group", FEATURE_NAMES, SMALL_FOREST)
    nodes = models.toPandas()
    assert not nodes.isna().any(axis=None)
    assert (
        nodes[nodes.node_depth == 0].groupby("group").size() == SMALL_FOREST.trees
    ).all()
    assert nodes.node_depth.max() == SMALL_FOREST.max_depth

    scores = serving.score_forest_per_group(
        df, models, "group", "row_id", FEATURE_NAMES
    ).toPandas()
    assert sorted(scores.row_id) == list(grouped.row_id)
    for key, group_pdf in scores.groupby("group"):
        group_nodes = nodes[nodes.group == key]
        assert group_pdf.probability.to_numpy() == pytest.approx(
            [
                brute_force_forest_probability(group_nodes, row)
                for row in group_pdf.to_dict("records")
            ]
        )
        assert brute_force_roc_auc(group_pdf.label, group_pdf.probability) > 0.8


@pytest.mark.parametrize("flag_count", [18, 250])
def test_sparse_fit_matches_brute_force_for_any_indicator_count(spark, flag_count):
    pdf = make_synthetic_data(1500, 4).assign(
        code=lambda data: data.index % (flag_count + 1), is_test=False
    )
    df = spark.createDataFrame(pdf).coalesce(1)
    scores = fit_and_score_sparse(
        df, FEATURE_NAMES[:3], {"code": flag_count}
    ).toPandas()
    features, labels = feature_arrays(scores, FEATURE_NAMES[:3])
    features = np.column_stack([features, np.eye(flag_count + 1)[scores.code, 1:]])
    expected = logistic_probability(brute_force_logistic(features, labels), features)
    assert scores.converged.all() and scores.probability.to_numpy() == pytest.approx(
        expected, abs=2e-4
    )
    assert (
        not fit_and_score_sparse(
            df, FEATURE_NAMES[:3], {"code": flag_count}, max_iterations=2
        )
        .first()
        .converged
    )


def test_forest_is_independent_of_task_count_and_other_groups(spark, grouped):
    df = spark.createDataFrame(grouped)
    single_task_models = forest.fit_forest_per_group(
        df, "group", FEATURE_NAMES, SMALL_FOREST
    )
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        assert_same_rows(
            forest.fit_forest_per_group(df, "group", FEATURE_NAMES, SMALL_FOREST),
            single_task_models,
            tolerance=0,
        )
    standalone_model = forest.fit_forest(
        df.where("group = 2"), FEATURE_NAMES[:3], SMALL_FOREST
    )
    assert_same_rows(
        standalone_model,
        single_task_models.where("group = 2").drop("group"),
        tolerance=0,
    )


def test_multi_bundle_fit_matches_locally_built_trees(spark, monkeypatch):
    monkeypatch.setattr(forest, "BUNDLE_CELLS", 200)
    df = spark.createDataFrame(make_synthetic_data(900, 13))
    feature_names = FEATURE_NAMES[:3]
    cells = Cells.of(df, feature_names).counts
    bundle_id = F.pmod(F.xxhash64(*feature_names), F.lit(-(-cells.count() // 200)))
    cells = (
        cells.withColumn("bundle", bundle_id)
        .orderBy("bundle", *feature_names)
        .toArrow()
    )
    builder = trees.TreeBuilder(
        [0, 1, 2], BINS + 1, SMALL_FOREST.max_depth, SMALL_FOREST.seed
    )
    levels = builder.grow(
        cells.select(feature_names).to_pandas().to_numpy(),
        cells,
        np.arange(SMALL_FOREST.trees),
    )
    expected = sorted(
        node for level in levels for node in zip(level.tree, level.place, level.share)
    )
    nodes = (
        forest.fit_forest(df, feature_names, SMALL_FOREST).orderBy("node_id").collect()
    )
    assert [(node.tree_id, node.churn_share) for node in nodes] == [
        (tree_id, share) for tree_id, _, share in expected
    ]


def test_single_bundle_counting_is_sharded_by_tree(spark, monkeypatch):
    df = spark.createDataFrame(make_synthetic_data(300, 14))
    original_count_level = forest._Steps.count_level
    expected = forest.fit_forest(df, FEATURE_NAMES, SMALL_FOREST).toArrow()
    call_count = spark.sparkContext.accumulator(0)

    class StepsSpy(forest._Steps):
        def count_level(self, *args):
            call_count.add(1)
            return original_count_level(self, *args)

    monkeypatch.setattr(forest, "_Steps", StepsSpy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        assert_same_rows(
            forest.fit_forest(df, FEATURE_NAMES, SMALL_FOREST), expected, tolerance=0
        )
    assert call_count.value >= SMALL_FOREST.max_depth * min(
        SMALL_FOREST.trees, spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("bundles", [1, 5, 12, 600])
def test_trees_per_shard_is_bounded_for_any_bundle_count(bundles):
    num_shards = forest._num_tree_shards(300, bundles, cores=12)
    assert 300 / num_shards <= 40 and num_shards * bundles % 12 == 0


def test_bootstrap_sample_is_drawn_once_per_tree(spark, monkeypatch):
    original_draw = forest._Steps.draw
    sample_count = spark.sparkContext.accumulator(0)

    class StepsSpy(forest._Steps):
        def draw(self, *args):
            result = original_draw(self, *args)
            sample_count.add(len(result["draws"][0]))
            return result

    monkeypatch.setattr(forest, "_Steps", StepsSpy)
    with settings(spark, {ROWS_PER_TASK_SETTING: "40"}):
        forest.fit_forest(
            spark.createDataFrame(make_synthetic_data(300, 14)),
            FEATURE_NAMES,
            SMALL_FOREST,
        ).collect()
    assert sample_count.value == SMALL_FOREST.trees


@pytest.mark.parametrize("most", [0, 255, 256, 2**16, 2**40])
def test_count_compression_round_trips_any_magnitude(most):
    assert forest._decompress_counts(
        forest._compress_counts(np.array([[0, most], [most, 0]]))
    ).tolist() == [0, most, most, 0]


def test_every_split_minimises_impurity_on_bootstrap_sample():
    pdf = make_synthetic_data(60, 5).assign(
        signal=lambda data: (data.signal * 31).astype("int8") + 1, bundle=0
    )
    cells = aggregate_to_cells(pdf.sort_values("signal"), ["bundle", "signal"])
    tree_ids = np.array([3])
    bins = cells["signal"].to_numpy()[:, None]
    sample = trees.Sample(bins, cells, tree_ids, 42)
    counts = np.concatenate([sample.hits, sample.weight - sample.hits]).astype(int)
    sample_bins = np.repeat(np.tile(bins[sample.cell, 0], 2), counts)
    labels = np.repeat([1, 0], len(sample.cell)).repeat(counts)
    levels = trees.TreeBuilder([0], BINS + 1, 4, 42).grow(bins, cells, tree_ids)
    nodes = {
        node.place: node
        for level in levels
        for node in map(trees.TreeNodes._make, zip(*level))
    }

    def split_impurity(mask, threshold):
        child_labels = [
            labels[mask & side]
            for side in (sample_bins <= threshold, sample_bins > threshold)
        ]
        return sum(len(child) * child.var() for child in child_labels if len(child))

    def assert_subtree_optimal(position, mask):
        node = nodes[position]
        assert node.share == pytest.approx(labels[mask].mean())
        min_impurity = min(
            split_impurity(mask, threshold) for threshold in sample_bins[mask]
        )
        if node.feature >= 0:
            assert split_impurity(mask, node.last_left_bin) == pytest.approx(
                min_impurity
            )
            assert node.gain == pytest.approx(
                split_impurity(mask, np.inf) - min_impurity
            )
            assert_subtree_optimal(
                2 * position, mask & (sample_bins <= node.last_left_bin)
            )
            assert_subtree_optimal(
                2 * position + 1, mask & (sample_bins > node.last_left_bin)
            )
        elif position < 2**4:
            assert split_impurity(mask, np.inf) == pytest.approx(min_impurity)

    assert_subtree_optimal(1, np.ones(len(sample_bins), dtype=bool))


def test_split_search_skips_empty_bins_and_picks_first_candidate_on_ties():
    counts = np.zeros((2, 2, 2, BINS + 1))
    counts[:, 0, 1, [3, 10]] = counts[:, 1, 1, [1, 2]] = [[4, 6], [4, 0]]
    _, node_indices, left_size, left_positives = trees._non_empty_bins(
        counts, *counts[:, 0].sum(axis=-1)
    )
    assert (list(node_indices), list(left_size), list(left_positives)) == (
        [1] * 4,
        [4, 10, 4, 10],
        [4] * 4,
    )
    builder = trees.TreeBuilder([5, 7], BINS + 1, 1, 42)
    candidates = np.array([[5, 7], [7, 5]])
    roots, leaves = builder.split(np.arange(2), np.ones(2, int), candidates, counts, 0)
    assert (list(roots.feature), list(roots.share), roots.last_left_bin[1]) == (
        [-1, 7],
        [0.5, 0.4],
        6,
    )
    assert list(leaves.share) == [1, 0]


def test_bootstrap_standard_error_decreases_with_row_count():
    for num_rows in (10**2, 10**8):
        cells = pa.table(
            {"bundle": [0], "rows": [num_rows], "churners": [num_rows // 2]}
        )
        sample = trees.Sample(np.ones((1, 1), "int8"), cells, np.arange(400), 42)
        assert np.std(sample.hits / sample.weight) == pytest.approx(
            0.5 / np.sqrt(num_rows), rel=0.15
        )


def test_forest_with_cycle_raises(spark):
    pdf = make_synthetic_data(60, 5)
    nodes = forest.fit_forest(
        spark.createDataFrame(pdf), FEATURE_NAMES, SMALL_FOREST
    ).toPandas()
    cyclic_nodes = nodes.assign(left_id=nodes.node_id)
    with pytest.raises(ValueError, match="never reaches a leaf"):
        trees.Forest(cyclic_nodes, FEATURE_NAMES).mean_leaf_share(
            pdf[FEATURE_NAMES].to_numpy(float)
        )


@pytest.mark.parametrize(
    ("depth", "in_sets"), [(1, True), (8, True), (11, True), (16, False)]
)
def test_large_batch_traversal_matches_row_wise_scores(
    spark, monkeypatch, depth, in_sets
):
    model = forest.fit_forest(
        spark.createDataFrame(make_synthetic_data(3000, 15)),
        FEATURE_NAMES,
        forest.ForestSettings(5, depth),
    )
    nodes = model.withColumn("missing_left", F.col("node_id") % 3 == 0).toPandas()
    features = make_synthetic_data(5003, 16)[FEATURE_NAMES].to_numpy(float, copy=True)
    features[::7, 0], features[::11, 1], features[::13, 0] = (
        np.nan,
        np.inf,
        nodes.threshold.max(),
    )
    predictor = trees.Forest(nodes, FEATURE_NAMES)
    expected = np.concatenate(
        [predictor.mean_leaf_share(batch) for batch in np.array_split(features, 50)]
    )
    monkeypatch.delattr(trees.Forest, "_walk_rows" if in_sets else "_walk_sets")
    assert np.array_equal(predictor.mean_leaf_share(features), expected)


def test_coalescing_small_batches_preserves_row_scores(spark):
    assert [
        len(batch)
        for batch in serving._coalesce_batches(iter([pa.array([1, 2])] * 5), 3)
    ] == [4, 4, 2]
    model = forest.fit_forest(
        spark.createDataFrame(make_synthetic_data(300, 17)), FEATURE_NAMES, SMALL_FOREST
    )
    df = spark.range(0, 65_001, numPartitions=1).withColumns(
        {name: F.rand(n) for n, name in enumerate(FEATURE_NAMES)}
    )
    scores = serving.score_forest(df, model).toPandas()
    predictor = trees.Forest(model.toPandas(), FEATURE_NAMES)
    expected = [
        predictor.mean_leaf_share(batch)
        for batch in np.array_split(scores[FEATURE_NAMES].to_numpy(), 65)
    ]
    assert len(scores) == 65_001 and np.array_equal(
        scores.probability, np.concatenate(expected)
    )


def test_forest_roc_auc_is_comparable_to_mllib(spark):
    train_df = spark.createDataFrame(make_synthetic_data(1500, 6))
    test_df = spark.createDataFrame(make_synthetic_data(3000, 7))
    assembler = VectorAssembler(inputCols=FEATURE_NAMES, outputCol="features")
    mllib = RandomForestRegressor(
        numTrees=40, maxDepth=5, featureSubsetStrategy="sqrt", seed=42
    )
    test_df = (
        mllib.fit(assembler.transform(train_df))
        .transform(assembler.transform(test_df))
        .drop("features")
    )
    model = forest.fit_forest(
        train_df, FEATURE_NAMES, forest.ForestSettings(trees=40, max_depth=5)
    )
    scores = serving.score_forest(test_df, model).toPandas()
    forest_auc = brute_force_roc_auc(scores.label, scores.probability)
    assert forest_auc == pytest.approx(
        brute_force_roc_auc(scores.label, scores.prediction), abs=0.01
    )
    assert forest_auc == pytest.approx(
        brute_force_roc_auc(scores.label, scores.signal), abs=0.02
    )


def test_forest_is_independent_of_row_order_and_partitioning(spark):
    df = spark.createDataFrame(make_synthetic_data(600, 8))
    refitted_model = forest.fit_forest(
        df.orderBy(F.desc("noise")).repartition(3), FEATURE_NAMES, SMALL_FOREST
    )
    assert_same_rows(refitted_model, forest.fit_forest(df, FEATURE_NAMES, SMALL_FOREST))


def test_cells_count_every_row_in_correct_bin(spark):
    pdf = make_synthetic_data(3200, 10).assign(
        flag=lambda data: (data.index > 0).astype(float)
    )
    cells = Cells.of(spark.createDataFrame(pdf), FEATURE_NAMES)
    edges = dict(cells.edges.collect())
    assert {name: len(bin_edges) for name, bin_edges in edges.items()} == {
        "signal": BINS - 1,
        "noise": BINS - 1,
    }
    edges |= {"flag": [0.5], "constant": [0.5]}
    binned_pdf = pdf.assign(
        **{name: np.searchsorted(edges[name], pdf[name]) + 1 for name in FEATURE_NAMES}
    )
    assert set(binned_pdf.signal.value_counts()) == {100}
    assert_same_rows(cells.counts, aggregate_to_cells(binned_pdf))


def test_heavily_duplicated_row_is_in_every_bootstrap_sample(spark):
    pdf = make_synthetic_data(2000, 11)
    high_risk_non_churner = pdf.nlargest(1, "signal").assign(label=0)
    df = spark.createDataFrame(
        pd.concat([pdf, high_risk_non_churner.sample(30_000, replace=True)])
    )
    model = forest.fit_forest(df, FEATURE_NAMES, SMALL_FOREST)
    assert (
        serving.score_forest(spark.createDataFrame(high_risk_non_churner), model)
        .first()
        .probability
        < 0.05
    )


def test_forest_predicts_base_rate_when_features_are_constant(spark):
    df = spark.createDataFrame(
        make_synthetic_data(4000, 12).assign(signal=0.0, noise=0.0, flag=0.0)
    )
    scores = serving.score_forest(
        df, forest.fit_forest(df, FEATURE_NAMES, SMALL_FOREST)
    ).toPandas()
    assert scores.probability.to_numpy() == pytest.approx(scores.label.mean(), abs=0.02)
    assert {
        row.importance
        for row in forest.feature_importances(df, FEATURE_NAMES, SMALL_FOREST).collect()
    } == {0.0}


def test_feature_importances_handle_class_imbalance(spark):
    df = spark.createDataFrame(make_synthetic_data(6000, 9, slope=4.0, offset=-5.5))
    ranking = forest.feature_importances(
        df, FEATURE_NAMES, forest.ForestSettings(trees=20, max_depth=3)
    ).collect()
    assert (ranking[0].feature_name, ranking[-1][:3]) == (
        "signal",
        ("constant", 0.0, 4),
    )
    assert sum(row.importance for row in ranking) == pytest.approx(1, abs=1e-3)
