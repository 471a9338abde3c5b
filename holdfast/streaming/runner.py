"""Helpers for running checkpointed streaming queries that can be stopped and resumed at any time."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from holdfast.sources.workspace import Workspace

SERVICE_INTERVAL = "2 minutes"


def run(
    writer: DataStreamWriter,
    workspace: Workspace,
    checkpoint_name: str,
    interval: str | None,
) -> None:
    """Trigger a query every ``interval`` until stopped; without one, process the available data and return.

    The checkpoint is stored in the workspace, alongside the output tables.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    query = (
        writer.option(
            "checkpointLocation", workspace.folder(f"progress/{checkpoint_name}")
        )
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def for_each_batch(
    stream: DataFrame,
    workspace: Workspace,
    checkpoint_name: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], None],
) -> None:
    """Call ``handler`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""
    run(
        stream.writeStream.outputMode("update").foreachBatch(handler),
        workspace,
        checkpoint_name,
        interval,
    )


def heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Return a stream of one zero-column row per trigger, since Spark skips batches with no new data."""
    return (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
        .select()
    )


def with_heartbeats(stream: DataFrame) -> DataFrame:
    """Add an all-null heartbeat row to the stream on every trigger."""
    return stream.unionByName(
        heartbeat_stream(stream.sparkSession), allowMissingColumns=True
    )


def append_to_table(
    stream: DataFrame, workspace: Workspace, table_name: str, interval: str | None
) -> DataFrame:
    """Append a stream to a table through Spark's file sink, which commits each batch exactly once."""
    run(
        stream.writeStream.format("parquet").option("path", workspace.path(table_name)),
        workspace,
        table_name,
        interval,
    )
    return workspace.read(table_name, stream.schema)


def upsert_to_table(
    aggregates: DataFrame,
    workspace: Workspace,
    table_name: str,
    interval: str | None,
    keys: Sequence[str],
    partition_expr: Column,
) -> DataFrame:
    """Upsert each batch's updated rows from a streaming aggregation, and return the table."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        workspace.upsert(table_name, batch, keys, partition_expr, batch_id)

    for_each_batch(aggregates, workspace, table_name, interval, upsert_batch)
    return workspace.read(table_name, aggregates.schema)
