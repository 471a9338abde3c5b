"""Incremental ingestion of a deployment's text files into the input tables.

Re-importing adds only new data. For a log or a metrics history, that means the lines after
those already imported, so these files must be append-only.
"""

import re
from urllib.parse import unquote

from pyspark.sql import functions as F

from holdfast.operators.log_records import LINE_KEY
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.text_files import (
    list_files,
    read_csv_lines,
    read_log,
    read_metrics_csv,
)
from holdfast.sources.workspace import Workspace, counter_partition


def import_exports(tables: Workspace, location: str, deployment_id: int) -> None:
    """Ingest new CSV exports from a path or glob into ``raw_lines`` (one partition per file) and ``raw_files``."""
    listing = list_files(tables.spark, location).withColumn(
        "deployment_id", F.lit(deployment_id).cast("long")
    )
    # Spark already holds the file listing on the driver, so the new entries are safe to collect.
    new_files = listing.join(
        tables.read("raw_files", SCHEMAS["raw_files"]), "file_id", "left_anti"
    ).toArrow()
    if not len(new_files):
        return
    paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))
        for uri in new_files["object_key"].to_pylist()
    ]
    # Write the lines first, because a stream loads a file as soon as it appears in ``raw_files``.
    tables.replace_partitions(
        "raw_lines", read_csv_lines(tables.spark, paths), "file_id"
    )
    tables.append(
        "raw_files",
        tables.spark.createDataFrame(new_files, listing.schema).select(
            *SCHEMAS["raw_files"].names
        ),
    )


def import_log(tables: Workspace, location: str, deployment_id: int) -> None:
    """Append new lines from a log file to ``run_log``."""
    tables.append_new(
        "run_log",
        read_log(tables.spark, location, deployment_id),
        LINE_KEY,
        counter_partition("line_no"),
    )


def import_metrics(tables: Workspace, location: str, deployment_id: int) -> None:
    """Append new rows from a CSV metrics history to ``model_metrics``."""
    history = read_metrics_csv(tables.spark, location, deployment_id)
    tables.append_new(
        "model_metrics",
        history,
        ["deployment_id", "row_no"],
        counter_partition("row_no"),
    )
