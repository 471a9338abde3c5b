"""Splits meet their size guarantees, are evenly distributed, and are reproducible."""

import math

import pytest
from pyspark.sql import functions as F

from holdfast.operators.split import stratify
from holdfast.plans.training import stable_customer_split, stratified_split
from holdfast.runtime import create_small_dataframe
from tests.support import assert_same_rows, run_duckdb_query


def assert_test_fraction(is_test):
    assert abs(is_test.mean() - 0.3) <= 2.5 / math.sqrt(len(is_test))


def assert_proportional(split_pdf, stratum_column):
    test_size = math.ceil(3 * len(split_pdf) / 10)
    assert split_pdf.is_test.sum() == test_size
    for _, is_test in split_pdf.groupby(stratum_column).is_test:
        assert abs(is_test.sum() - len(is_test) * test_size / len(split_pdf)) < 1


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_stratified_split_has_exact_size_and_even_distribution(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result = stratified_split(spark, data_dir)
    labelled_sql = "SELECT customer_id, tenure, contract, churn FROM subscribers WHERE churn IS NOT NULL"
    assert_same_rows(result.drop("is_test"), run_duckdb_query(data_dir, labelled_sql))

    split_pdf = result.toPandas()
    assert_proportional(split_pdf, "churn")
    assert_test_fraction(
        split_pdf.sort_values("customer_id").is_test[: len(split_pdf) // 2]
    )
    for column in ("contract", "tenure"):
        for _, is_test in split_pdf.groupby(column, dropna=False).is_test:
            assert_test_fraction(is_test)


def test_stratified_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(500).select(
        (F.col("id") % 400).alias("id"), (F.col("id") % 4 == 0).alias("label")
    )
    split_df = stratify(df, "label")
    assert_same_rows(
        stratify(df.orderBy(F.desc("id")).repartition(7), "label"), split_df
    )
    assert stratify(df, "label", seed=43).exceptAll(split_df).count() > 100


def test_heavily_duplicated_rows_are_split_proportionally(spark):
    duplicate_count = 200_000
    df = spark.range(duplicate_count + 1000).withColumns(
        {"id": F.greatest(F.col("id") - duplicate_count, F.lit(0)), "y": F.lit(1)}
    )
    split_pdf = stratify(df, "y").toPandas()
    assert len(split_pdf) == duplicate_count + 1000
    assert_proportional(split_pdf, "y")
    assert split_pdf.is_test[split_pdf.id == 0].mean() == pytest.approx(0.3, abs=1e-4)


def test_duplicate_rows_do_not_skew_output_partitions(spark):
    df = spark.range(20_000).withColumns({"id": F.col("id") % 200, "y": F.lit(1)})
    partition_sizes = (
        stratify(df, "y").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    )
    assert partition_sizes.sum() == 20_000 and partition_sizes.max() < 5_000


def test_each_group_is_split_independently(spark, as_if_huge):
    rows = [
        (size, n, n % 3 == 0) for size in (1, 2, 4, 10, 11, 97) for n in range(size)
    ]
    split_pdf = stratify(
        create_small_dataframe(spark, rows, "size int, n int, label boolean"),
        "label",
        ["size"],
    ).toPandas()
    assert len(split_pdf) == len(rows)
    for _, group in split_pdf.groupby("size"):
        assert_proportional(group, "label")


def test_customer_split_assignment_is_stable(spark, medium_dir, small_dir):
    uploads = run_duckdb_query(
        medium_dir, "FROM subscriber_uploads WHERE customer_id IS NOT NULL"
    ).to_pandas()
    split_pdf = (
        stable_customer_split(spark, medium_dir)
        .toPandas()
        .merge(uploads, on=["record_id", "customer_id"])
    )
    assert len(split_pdf) == len(uploads)
    assert split_pdf.groupby("customer_id").is_test.nunique().max() == 1
    for subset in [
        split_pdf,
        split_pdf[split_pdf.churn == "Yes"],
        *[group for _, group in split_pdf.groupby("deployment_id")],
    ]:
        assert_test_fraction(subset.drop_duplicates("customer_id").is_test)

    assignments = split_pdf.groupby("customer_id").is_test.first()
    overlap_pdf = (
        stable_customer_split(spark, small_dir)
        .toPandas()
        .join(assignments.rename("before"), "customer_id")
        .dropna()
    )
    assert len(overlap_pdf) > 100 and (overlap_pdf.is_test == overlap_pdf.before).all()
    reseeded_pdf = stable_customer_split(spark, medium_dir, seed=1).toPandas()
    assert (
        reseeded_pdf.is_test != reseeded_pdf.customer_id.map(assignments)
    ).mean() > 0.3
