"""Test file I/O, synthetic data generation and the CLI."""

import inspect
import os
import random
from datetime import datetime

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast import cli
from holdfast.catalog import all_jobs
from holdfast.models.rules import risk_score
from holdfast.plans.encoding import export_encoded_csv
from holdfast.plans.ingestion import latest_file_summary
from holdfast.plans.logs import last_run_status
from holdfast.sources.schemas import SCHEMAS, STORED_NUMERIC_COLUMNS
from holdfast.sources.synthetic import CATEGORY_PROBABILITIES, generate_subscribers
from holdfast.sources.tables import read_table
from holdfast.sources.text_files import (
    MalformedFileError,
    describe_csv,
    list_files,
    read_log,
    read_subscriber_csv,
    write_csv,
)
from tests.awkward import make_subscriber
from tests.support import (
    brute_force_roc_auc,
    assert_same_rows,
    run_sql_definition,
    settings,
    write_tables,
)


def test_read_log_preserves_line_numbers_across_partitions(spark, tmp_path):
    lines = [f"line {n}" * (n % 5) for n in range(1, 400)]
    (tmp_path / "job.log").write_text("\n".join(lines) + "\n")
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "256",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        log_df = read_log(spark, str(tmp_path / "job.log"), 7)
        assert sorted(log_df.collect()) == [
            (7, n, line) for n, line in enumerate(lines, 1)
        ]


def test_read_log_rejects_multiple_files(spark, tmp_path):
    for name in ("job.log", "job.log.1"):
        (tmp_path / name).write_text("a line\n")
    with pytest.raises(ValueError, match="more than one file"):
        read_log(spark, str(tmp_path), 7)


def test_csv_round_trip(spark, tmp_path):
    tenure = F.col("tenure")
    edge_case_values = F.when(tenure % 9 == 0, ' Voucher,\n"gift"\r\n\n \\ é ').when(
        tenure > 5, F.col("payment_method")
    )
    subscribers_df = generate_subscribers(spark, 500).withColumn(
        "payment_method", edge_case_values
    )
    export_dir = str(tmp_path / "exports (é)")
    write_csv(subscribers_df, export_dir)
    expected_df = subscribers_df.withColumns(
        {column: F.col(column).cast("double") for column in STORED_NUMERIC_COLUMNS}
    )
    assert_same_rows(read_subscriber_csv(spark, export_dir), expected_df)
    sizes = [file.stat().st_size for file in tmp_path.glob("*/part-*")]
    assert sorted(
        row.size_bytes for row in list_files(spark, export_dir).collect()
    ) == sorted(sizes)


def test_malformed_file_error_includes_file_name(spark, tmp_path):
    # The second file is corrupted on purpose.
    (tmp_path / "good.csv").write_bytes(b"\xef\xbb\xbfcustomerID,Churn\r\nC1,No\r\n")
    assert read_subscriber_csv(spark, str(tmp_path)).select(
        "customer_id", "churn"
    ).collect() == [("C1", "No")]
    (tmp_path / "bad.csv").write_text('customerID,Churn\nC2,No\n"C3,Yes\n')
    with pytest.raises(MalformedFileError, match="bad.csv: quoting in line 3"):
        read_subscriber_csv(spark, str(tmp_path))


def test_encoded_csv_export_matches_sql_definition(spark, small_dir, out):
    manifest = export_encoded_csv(spark, small_dir, out).toPandas()
    expected = run_sql_definition(small_dir, "explore_and_encode")
    assert set(zip(manifest.status, manifest.column_count)) == {("success", 30)}
    assert manifest.row_count.sum() == expected.num_rows
    dtypes = dict(
        zip(expected.column_names, map(str, duckdb.from_arrow(expected).types))
    )
    assert_same_rows(
        duckdb.read_csv(
            f"{out}/encoded_csv/*.csv", header=True, dtype=dtypes
        ).to_arrow_table(),
        expected,
    )


def test_manifest_counts_multiline_records_once(spark, tmp_path, out):
    records = [
        make_subscriber(random.Random(n), customer_id=f'C{n}\n"second" line')
        for n in range(9)
    ]
    manifest = export_encoded_csv(
        spark, write_tables(tmp_path, {"subscribers": records}), out
    )
    assert manifest.select("status", "row_count", "column_count").collect() == [
        ("success", 9, 30)
    ]


def test_manifest_marks_corrupt_export_as_failed(spark, tmp_path):
    # The second file is corrupted on purpose.
    (tmp_path / "a.csv").write_text("id,n\nC1,1\n")
    (tmp_path / "b.csv").write_text("id,n\nC1,1\nC2,many\n")
    manifest = describe_csv(
        spark, str(tmp_path), StructType.fromDDL("id string, n int")
    ).orderBy("object_key")
    assert manifest.select("status", "row_count").collect() == [
        ("success", 1),
        ("failed", None),
    ]


def test_incremental_import_adds_only_new_data(spark, tmp_path, out, as_if_huge):
    def append_and_import(source_type, text):
        with open(tmp_path / source_type, "a", newline="") as file:
            file.write(text)
        os.utime(tmp_path / source_type, (0, (tmp_path / source_type).stat().st_size))
        cli.main(
            [
                "import",
                source_type,
                str(tmp_path / source_type),
                out,
                "--deployment",
                "7",
            ]
        )

    # The files contain synthetic test data, and the last metrics row is truncated on purpose.
    append_and_import(
        "log", "2024-05-01 10:00:00,000 | ERROR | PIPELINE RUN FAILED: no input\n"
    )
    append_and_import(
        "log",
        "2024-05-01 10:02:09,500 | INFO | PIPELINE RUN COMPLETED SUCCESSFULLY in 9.5s\n",
    )
    assert last_run_status(spark, out).collect() == [
        (7, "2024-05-01 10:02:09,500", "success", 9.5, 2)
    ]

    header = "timestamp,model,accuracy,precision,recall,f1_score,roc_auc\r\n"
    append_and_import(
        "metrics",
        f"{header}2024-05-01T12:02:08.250000+02:00,RandomForest,0.8,0.7,0.6,0.65,nan\r\n",
    )
    append_and_import("metrics", "2024-05-01T10:04:00,RandomForest,0.9\r\n")
    assert sorted(read_table(spark, out, "model_metrics").collect()) == [
        (
            7,
            2,
            datetime(2024, 5, 1, 10, 2, 8, 250000),
            "RandomForest",
            0.8,
            0.7,
            0.6,
            0.65,
            None,
        ),
        (
            7,
            3,
            datetime(2024, 5, 1, 10, 4),
            "RandomForest",
            0.9,
            None,
            None,
            None,
            None,
        ),
    ]

    for chunk in ("customerID,Churn\nC1,No\n", "C2,Yes\n", ""):
        append_and_import("exports", chunk)
    summary = latest_file_summary(spark, out).first()
    assert (
        summary.deployment_id,
        summary.file_versions,
        summary.row_count,
        summary.column_count,
    ) == (7, 2, 2, 2)


def test_generated_subscribers_match_expected_schema_and_distributions(spark):
    generated_df = generate_subscribers(spark, 20_000)
    assert generated_df.dtypes == [
        (field.name, field.dataType.simpleString()) for field in SCHEMAS["subscribers"]
    ]
    pdf = generated_df.toPandas()
    assert pdf.customer_id.is_unique and (pdf.tenure.min(), pdf.tenure.max()) == (0, 72)
    assert pdf.monthly_charges.between(18, 120).all()
    assert ((pdf.total_charges == " ") == (pdf.tenure == 0)).all()
    long_tenure_pdf = pdf[pdf.tenure > 12]
    noise = (
        long_tenure_pdf.total_charges.astype(float)
        - long_tenure_pdf.tenure * long_tenure_pdf.monthly_charges
    )
    assert noise.std() == pytest.approx(50, abs=2)
    for column, probabilities in CATEGORY_PROBABILITIES.items():
        assert pdf[column].value_counts(normalize=True).to_dict() == pytest.approx(
            probabilities, abs=0.015
        )
    assert_same_rows(
        generate_subscribers(spark, 100), generated_df.where("customer_id < 'C10100'")
    )


def test_generated_labels_correlate_with_risk_score(spark):
    labels = (
        generate_subscribers(spark, 40_000)
        .select("churn", risk_score().alias("risk_score"))
        .toPandas()
    )
    churned = labels.churn == "Yes"
    assert churned[labels.risk_score == 0.35].mean() == pytest.approx(0.5, abs=0.04)
    assert brute_force_roc_auc(churned[:4000], labels.risk_score[:4000]) > 0.75


def test_every_job_has_docstring_and_requires_only_spark_and_data_dir():
    for job in all_jobs().values():
        required_params = [
            name
            for name, p in inspect.signature(job).parameters.items()
            if p.default is p.empty
        ]
        assert required_params == ["spark", "data_dir"] and job.__doc__


def test_command_line(spark, tmp_path, capsys):
    data_dir = str(tmp_path / "data")
    result_dir = str(tmp_path / "result")
    cli.main(["generate", data_dir, "--rows", "250"])
    for rerun_args in (["generate", data_dir], ["generate", data_dir, "--csv"]):
        with pytest.raises(Exception, match="already exists"):
            cli.main(rerun_args)
    cli.main(["run", "churn_class_shares", data_dir, "--save", result_dir])
    assert sum(row.row_count for row in spark.read.parquet(result_dir).collect()) == 250
    cli.main(["list"])
    assert "full_churn_run" in capsys.readouterr().out
    for invalid_args in (
        ["run", "no_such_job", data_dir],
        ["run", "churn_class_shares", data_dir, "--every"],
    ):
        with pytest.raises(SystemExit):
            cli.main(invalid_args)
