"""Batch and streaming readers for the input tables. Directories can be any URI that Spark can access."""

import re

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.functions.times import as_utc
from holdfast.operators.joins import join_lookup
from holdfast.runtime import create_small_dataframe
from holdfast.sources.schemas import SCHEMAS

_MAX_PUSHDOWN_FILE_IDS = 5_000


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory."""
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path`` on any Hadoop-compatible file system."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches the glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, failing if ``target`` already exists."""
    (fs, source_path), (_, target_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")


def read_if_present(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the ``schema`` columns of a Parquet table, or return an empty DataFrame if ``path`` does not exist."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not exists(spark, path):
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        spark.read.schema(SCHEMAS[name])
        .parquet(table_path(data_dir, name))
        .select(*SCHEMAS[name].names)
    )


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, or return an empty DataFrame if it is missing, as in a new installation."""
    return read_if_present(spark, table_path(data_dir, name), SCHEMAS[name])


def read_raw_lines(
    spark: SparkSession, data_dir: str, files_df: DataFrame
) -> DataFrame:
    """Read ``raw_lines`` for the files in ``files_df``, which must be a stored table or materialized.

    Up to a few thousand file IDs are pushed down to the scan to prune the partitions and row groups of other files.
    """
    lines_df = read_table(spark, data_dir, "raw_lines")
    file_ids_df = files_df.select("file_id")
    file_ids = [
        row.file_id for row in file_ids_df.limit(_MAX_PUSHDOWN_FILE_IDS + 1).collect()
    ]
    if len(file_ids) > _MAX_PUSHDOWN_FILE_IDS:
        return join_lookup(lines_df, file_ids_df, ["file_id"], "left_semi")
    return lines_df.filter(F.col("file_id").isin(file_ids))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    path = table_path(data_dir, name)
    if not exists(spark, path):
        raise FileNotFoundError(f"there is no table to follow at {path}")
    # The file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = re.sub(r"parquet$", "{parquet}", path)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("recursiveFileLookup", True)
        .parquet(pattern)
    )


def describe_stored_table(spark: SparkSession, path: str) -> DataFrame:
    """Return a Parquet table's shape, size and last modification time, using its footers and file listing."""
    if not exists(spark, path):
        raise FileNotFoundError(f"no dataset has been stored at {path} yet")
    table_df = spark.read.parquet(path)
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files_df.agg(
        F.sum("length").alias("file_size_bytes"),
        as_utc(F.max("modificationTime")).alias("last_modified"),
    ).select(
        table_df.agg(F.count("*")).scalar().alias("row_count"),
        F.lit(len(table_df.columns)).alias("column_count"),
        "file_size_bytes",
        "last_modified",
    )


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
