"""End-to-end churn pipeline: ingest, preprocess, explore, train, evaluate and log results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.journal import Run
from holdfast.models.forest import ForestSettings
from holdfast.operators.split import SEED, TEST_FRACTION
from holdfast.plans.encoding import IMPORTANCE_FOREST, explore
from holdfast.plans.preprocessing import preprocess
from holdfast.plans.training import train
from holdfast.runtime import create_small_dataframe
from holdfast.sources.schemas import METRIC_COLUMNS
from holdfast.sources.tables import read_table
from holdfast.sources.text_files import read_subscriber_csv
from holdfast.sources.workspace import Workspace

__all__ = ["full_churn_run"]

_RESULT_SCHEMA = ", ".join(
    [
        "model_name string, status string, error string, rows_processed bigint, train_rows bigint, test_rows bigint"
    ]
    + [f"{column} double" for column in METRIC_COLUMNS]
)


def full_churn_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    forest: ForestSettings = ForestSettings(),
    importance_forest: ForestSettings = IMPORTANCE_FOREST,
    csv: bool = False,
    test_share: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Run the full pipeline on raw subscriber data, saving the models and logging metrics and run status.

    Returns one row per model. A stage failure does not raise: it is logged, published and
    returned as a single row containing the error. If ``csv`` is true, ``data_dir`` is a path or
    glob pattern for CSV exports instead of the table directory.
    """
    run = Run.begin(Workspace.open(spark, output_dir))

    def run_pipeline() -> tuple[int, DataFrame]:
        raw_df = (
            read_subscriber_csv(spark, data_dir)
            if csv
            else read_table(spark, data_dir, "subscribers")
        )
        return run_all_stages(
            raw_df, data_dir, run, forest, importance_forest, test_share, seed
        )

    result = run.attempt(run_pipeline)
    if result.metrics is None:
        null_values = [None] * (2 + len(METRIC_COLUMNS))
        return create_small_dataframe(
            spark, [(None, "failed", result.error, 0, *null_values)], _RESULT_SCHEMA
        )
    return result.metrics.select(
        "model_name",
        F.lit("success").alias("status"),
        F.lit(None).cast("string").alias("error"),
        F.lit(result.rows_processed).cast("long").alias("rows_processed"),
        "train_rows",
        "test_rows",
        *METRIC_COLUMNS,
    )


def run_all_stages(
    raw_df: DataFrame,
    source: str,
    run: Run,
    forest: ForestSettings,
    importance_forest: ForestSettings,
    test_share: float,
    seed: int,
) -> tuple[int, DataFrame]:
    """Run and log each stage on raw subscriber data. Return the input row count and the model metrics."""
    input_count = run.log_ingestion(raw_df, source)
    preprocessed = preprocess(raw_df, run.workspace)
    preprocessed_count = preprocessed.count()
    run.log(
        f"PREPROCESSING: table written | shape={preprocessed_count, len(preprocessed.columns)}"
    )
    encoded = explore(preprocessed, run.workspace, importance_forest)
    run.log(
        f"EDA: findings and table written | shape={preprocessed_count, len(encoded.columns)}"
    )
    return input_count, train(encoded, run, forest, test_share, seed)
