"""Score DataFrames with models stored as tables.

A model's ``feature_name`` is either an input column, parsed as a number, or ``column=value`` for a flag
that is 1 where the column equals that value exactly. Each row is scored independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.numbers import as_number, sigmoid
from holdfast.models.logistic import INTERCEPT
from holdfast.models.trees import Forest
from holdfast.operators.encoding import flag
from holdfast.operators.joins import join_lookup
from holdfast.operators.metrics import predicted_class
from holdfast.runtime import collect_bounded, materialize, rows_per_task

# Model tables do not grow with the data. These limits are checked before a model is sent to all tasks.
MAX_WEIGHTS = 10_000
MAX_NODES = 2_000_000

# Each forest traversal has a fixed overhead, so Arrow batches are coalesced to at least this many rows.
_SCORING_BATCH_ROWS = 30_000


def feature_value(rows: DataFrame, feature_name: str) -> Column:
    """Return a model feature as a double column, null where the value is missing."""
    column, is_flag, value = feature_name.partition("=")
    return (
        flag(column, value).cast("double") if is_flag else as_number(rows, feature_name)
    )


def log_odds(rows: DataFrame, model: DataFrame) -> Column:
    """Build a logistic model's log-odds expression over ``rows``, which may be a streaming DataFrame."""
    terms = []
    for term in sorted(
        collect_bounded(model, MAX_WEIGHTS, "weights"), key=lambda row: row.feature_name
    ):
        if term.feature_name == INTERCEPT:
            value = F.lit(1.0)
        elif "=" in term.feature_name:
            value = feature_value(rows, term.feature_name)
        else:
            imputed = F.coalesce(
                feature_value(rows, term.feature_name), F.lit(term.fill_value)
            )
            value = (imputed - term.scale_min) / term.scale_range
        terms.append(term.weight * value)
    return _balanced_sum(terms)


def score_logistic(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``probability`` column using a logistic model table."""
    return rows.withColumn("probability", sigmoid(log_odds(rows, model)))


def score_forest(rows: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``probability`` column using a forest's node table.

    Nested ``CASE`` expressions for a whole forest exceed the JVM's code size limits, so the trees
    are traversed in NumPy. Only the features they use are sent to the Python workers.
    """
    nodes = model.limit(MAX_NODES + 1).toArrow().to_pandas()
    if len(nodes) > MAX_NODES:
        raise ValueError(f"more than {MAX_NODES:,} nodes")
    feature_names = sorted(set(nodes.loc[~nodes["is_leaf"], "feature_name"]))
    broadcast_nodes = rows.sparkSession.sparkContext.broadcast(nodes)

    @F.arrow_udf("double")
    def predict_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        forest = Forest(broadcast_nodes.value, feature_names)
        for batch in _coalesce_batches(batches, _SCORING_BATCH_ROWS):
            values = (
                batch.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(batch), len(feature_names))
            )
            yield pa.array(forest.mean_leaf_share(values))

    feature_array = F.array(
        *[feature_value(rows, name) for name in feature_names]
    ).cast("array<double>")
    return rows.withColumn("probability", predict_probability(feature_array))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add the ``predicted`` class derived from ``probability``."""
    return scored_df.withColumn("predicted", predicted_class(F.col("probability")))


def score_logistic_per_group(
    rows: DataFrame, models: DataFrame, key: str, features: Sequence[str]
) -> DataFrame:
    """Add a ``probability`` column using each group's logistic model. Features must be non-null."""
    term_names = [INTERCEPT, *features]
    weights = F.array(
        *[
            F.max(F.when(F.col("feature_name") == name, F.col("weight")))
            for name in term_names
        ]
    )
    rows = join_lookup(rows, models.groupBy(key).agg(weights.alias("_weights")), [key])
    terms = [
        F.col("_weights")[index] * value
        for index, value in enumerate([F.lit(1.0), *map(F.col, features)])
    ]
    return rows.withColumn("probability", sigmoid(_balanced_sum(terms))).drop(
        "_weights"
    )


def score_forest_per_group(
    rows: DataFrame, models: DataFrame, key: str, row_id: str, features: Sequence[str]
) -> DataFrame:
    """Add a ``probability`` column using each group's forest. ``rows`` must be stored or materialized.

    Large groups are sharded by a hash of ``row_id``, and the group's forest is replicated to each shard.
    """
    columns = rows.columns
    rows_per_shard = rows_per_task(rows.sparkSession)
    shards_df = materialize(
        rows.groupBy(key).agg(F.ceil(F.count("*") / rows_per_shard).alias("_shards"))
    )

    def score_shard(shard: pd.DataFrame, nodes: pd.DataFrame) -> pd.DataFrame:
        values = shard[list(features)].to_numpy(np.float64)
        return shard[columns].assign(
            probability=Forest(nodes, features).mean_leaf_share(values)
        )

    sharded_df = join_lookup(rows, shards_df, [key]).withColumn(
        "_shard", F.pmod(F.xxhash64(row_id), F.col("_shards"))
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
    replicas_df = join_lookup(models, shards_df, [key]).withColumn("_shard", shard_ids)
    schema = rows.withColumn("probability", F.lit(0.0)).schema
    return (
        sharded_df.groupBy(key, "_shard")
        .cogroup(replicas_df.groupBy(key, "_shard"))
        .applyInPandas(score_shard, schema)
    )


def _coalesce_batches(batches: Iterator[pa.Array], rows: int) -> Iterator[pa.Array]:
    """Concatenate batches in order until each has at least ``rows`` rows. The last may be smaller."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= rows:
            yield pa.concat_arrays(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum terms as a balanced expression tree; a thousand chained additions would overflow the planner's stack."""
    if len(terms) <= 1:
        return terms[0] if terms else F.lit(0.0)
    middle = len(terms) // 2
    return _balanced_sum(terms[:middle]) + _balanced_sum(terms[middle:])
