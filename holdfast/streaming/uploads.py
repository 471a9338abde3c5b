"""Streaming jobs over subscriber uploads that handle late and out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdfast.features import churned, has_label
from holdfast.models.serving import score_logistic, with_prediction
from holdfast.operators.joins import join_lookup
from holdfast.runtime import materialize
from holdfast.sources.schemas import SCHEMAS, UPLOAD_KEY
from holdfast.sources.tables import read_table, stream_table
from holdfast.sources.workspace import Workspace
from holdfast.streaming.runner import append_to_table, for_each_batch, upsert_to_table

__all__ = [
    "stream_current_snapshot",
    "stream_score_uploads",
    "stream_churn_by_contract",
]

SNAPSHOT_TABLE = "current_snapshot"
SNAPSHOT_SCHEMA = StructType(
    [field for field in SCHEMAS["subscriber_uploads"] if field.name != "received_at"]
)


def stream_current_snapshot(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each deployment's latest upload in ``current_snapshot``, replacing the previous one.

    Rows of an upload may arrive over weeks, even after the next upload has begun; see
    :func:`update_snapshot`.
    """
    workspace = Workspace.open(spark, output_dir)
    uploads = stream_table(spark, data_dir, "subscriber_uploads")
    for_each_batch(
        uploads,
        workspace,
        SNAPSHOT_TABLE,
        interval,
        lambda batch, _: update_snapshot(workspace, batch),
    )
    return workspace.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA)


def update_snapshot(workspace: Workspace, batch: DataFrame) -> None:
    """Merge a batch of rows into the snapshot, which is partitioned by deployment.

    A newer upload overwrites its deployment's partition. Late rows of the stored upload are
    appended, and rows of older uploads are dropped. The update is idempotent.
    """
    key = "deployment_id"
    latest_at = F.col("newest")
    stored_at = F.col("stored_at")
    batch = batch.select(*SNAPSHOT_SCHEMA.names)
    latest_uploads = materialize(
        batch.groupBy(key).agg(F.max("uploaded_at").alias("newest"))
    )
    stored = join_lookup(
        workspace.read(SNAPSHOT_TABLE, SNAPSHOT_SCHEMA),
        latest_uploads.select(key),
        [key],
        "left_semi",
    )
    upload_times = materialize(
        latest_uploads.join(
            stored.groupBy(key).agg(F.max("uploaded_at").alias("stored_at")),
            key,
            "left",
        )
    )

    def get_latest_upload_rows(deployments: DataFrame) -> DataFrame:
        return join_lookup(
            batch,
            deployments.select(key, latest_at.alias("uploaded_at")),
            UPLOAD_KEY,
            "left_semi",
        )

    to_append = upload_times.filter(latest_at == stored_at)
    to_overwrite = upload_times.filter(stored_at.isNull() | (latest_at > stored_at))
    if not to_append.isEmpty():
        late_rows = get_latest_upload_rows(to_append).join(
            stored.select("record_id"), "record_id", "left_anti"
        )
        late_rows.hint("rebalance", key).write.partitionBy(key).mode("append").parquet(
            workspace.path(SNAPSHOT_TABLE)
        )
    if not to_overwrite.isEmpty():
        workspace.replace_partitions(
            SNAPSHOT_TABLE,
            get_latest_upload_rows(to_overwrite).hint("rebalance", key),
            key,
        )


def stream_score_uploads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Score incoming upload rows with the saved logistic model and append them to ``upload_scores``.

    The model is read when the stream starts. Every record is scored exactly once, with the same
    result as batch scoring.
    """
    uploads = stream_table(spark, data_dir, "subscriber_uploads")
    scores = with_prediction(
        score_logistic(uploads, read_table(spark, data_dir, "saved_logistic"))
    )
    scores = scores.select(
        "record_id", "deployment_id", "customer_id", "probability", "predicted"
    )
    return append_to_table(
        scores, Workspace.open(spark, output_dir), "upload_scores", interval
    )


def stream_churn_by_contract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Maintain the churn rate per upload and contract in ``churn_by_contract``.

    There is no watermark, because late rows must never be dropped. The state is one small row
    per upload and contract.
    """
    keys = [*UPLOAD_KEY, "contract"]
    labelled_rows = stream_table(spark, data_dir, "subscriber_uploads").filter(
        has_label() & F.isnotnull("contract")
    )
    rates = labelled_rows.groupBy(*keys).agg(
        F.count("*").alias("row_count"), F.count_if(churned()).alias("churned")
    )
    rates = rates.withColumn("churn_rate", F.col("churned") / F.col("row_count"))
    upload_month = F.year("uploaded_at") * 100 + F.month("uploaded_at")
    return upsert_to_table(
        rates,
        Workspace.open(spark, output_dir),
        "churn_by_contract",
        interval,
        keys,
        upload_month,
    )
