"""Fit L2-regularised logistic regression on double features and a 0/1 ``label``.

MLlib's solver fits one model at a time, takes dozens of passes and stops about 1e-6 short of the
optimum. With a few dozen features, Newton's method converges in about seven passes, each a plain
Spark aggregation, and any number of models can share those passes. Its cost is quadratic in the
number of features, so models that one-hot encode every category in the data use MLlib instead.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.models.groups import SizedGroups
from holdfast.models.newton import loss_terms, minimise, term_count
from holdfast.runtime import create_small_dataframe

logger = logging.getLogger(__name__)

MAX_ITERATIONS = 1_000
INTERCEPT = "intercept"

_WEIGHTS = "feature_name string, weight double, converged boolean"
# Maximum number of large groups fitted together; limits the aggregates collected to the driver in each pass.
_GROUPS_PER_WAVE = 5_000


def fit_logistic(
    rows: DataFrame, features: Sequence[str], max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Fit one model and return its model table. ``rows`` must be stored or materialized and contain both classes."""
    weights = _fit_together(
        rows.withColumn("_all", F.lit(0)), "_all", [0], features, max_iterations
    )
    return _to_model_table(weights.drop("_all")).coalesce(1)


def fit_logistic_per_group(
    rows: DataFrame,
    key: str,
    features: Sequence[str],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit one model per bigint ``key`` on stored or materialized ``rows`` and return the model tables.

    Each group must contain both classes. Small groups are fitted locally in a single task. Large groups
    are fitted together, in distributed passes over their partitions.
    """
    groups = SizedGroups.of(rows, key)
    names = [INTERCEPT, *features]

    def fit_small_group(group: pd.DataFrame) -> pd.DataFrame:
        values = group[list(features)].to_numpy()
        labels = group["label"].to_numpy()
        weights, converged = minimise(
            lambda trial_weights: loss_terms(values, labels, trial_weights[0])[None],
            1,
            len(names),
            max_iterations,
        )
        return pd.DataFrame(
            {
                key: group[key].iloc[0],
                "feature_name": names,
                "weight": weights[0],
                "converged": converged[0],
            }
        )

    small_df = groups.small_rows.select(key, *features, "label")
    weights_df = small_df.groupBy(key).applyInPandas(
        fit_small_group, f"{key} bigint, {_WEIGHTS}"
    )
    for keys, batch_df in groups.waves(_GROUPS_PER_WAVE):
        weights_df = weights_df.unionByName(
            _fit_together(batch_df, key, keys, features, max_iterations)
        )
    return _to_model_table(weights_df)


def fit_and_score_sparse(
    split_df: DataFrame,
    features: Sequence[str],
    max_codes: Mapping[str, int],
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Fit on the training rows of a stored or materialized ``split_df``, then add ``probability`` and ``converged``.

    ``max_codes`` maps each categorical column to its highest code. Positive codes are one-hot encoded and
    used alongside ``features``. Feature vectors are sparse, so any number of categories is supported.
    """
    categorical = [name for name, max_code in max_codes.items() if max_code]
    df = split_df
    one_hot_cols = [f"_{name}_flags" for name in categorical]
    if categorical:
        # OneHotEncoder drops the last category, so remap code 0 to the last index.
        df = split_df.withColumns(
            {
                f"_{name}": F.pmod(F.col(name) - 1, F.lit(max_codes[name] + 1))
                for name in categorical
            }
        )
        df = (
            OneHotEncoder(
                inputCols=[f"_{name}" for name in categorical], outputCols=one_hot_cols
            )
            .fit(df)
            .transform(df)
        )
    df = VectorAssembler(
        inputCols=[*features, *one_hot_cols], outputCol="features"
    ).transform(df)
    train_df = df.where("NOT is_test")
    # MLlib averages the loss, so the penalty is divided by the number of rows.
    solver = LogisticRegression(
        regParam=1 / train_df.count(),
        standardization=False,
        maxIter=max_iterations,
        tol=1e-9,
    )
    model = solver.fit(train_df)
    converged = model.summary.totalIterations < max_iterations
    logger.log(
        logging.INFO if converged else logging.WARNING,
        "sparse logistic fit converged: %s",
        converged,
    )
    probability = vector_to_array("probability")[1].alias("probability")
    return model.transform(df).select(
        *split_df.columns, probability, F.lit(converged).alias("converged")
    )


def _fit_together(
    rows: DataFrame,
    key: str,
    group_keys: Sequence[int],
    features: Sequence[str],
    max_iterations: int,
) -> DataFrame:
    """Fit one model for each of the sorted ``group_keys`` by aggregating per-partition sums of the loss terms."""
    spark = rows.sparkSession
    names = [INTERCEPT, *features]
    n_terms = term_count(len(names))
    sorted_keys = np.array(group_keys)
    rows = rows.select(key, "label", *features)

    def aggregate_loss_terms(trial_weights: np.ndarray) -> np.ndarray:
        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = {}
            for batch in batches:
                row_keys, labels, *columns = (
                    column.to_numpy() for column in batch.columns
                )
                values = np.column_stack(columns)
                model_indices = np.searchsorted(sorted_keys, row_keys)
                for model in np.unique(model_indices):
                    mask = model_indices == model
                    sums[model] = sums.get(model, 0) + loss_terms(
                        values[mask], labels[mask], trial_weights[model]
                    )
            for model, terms in sums.items():
                yield pa.record_batch(
                    {"term": model * n_terms + np.arange(n_terms), "value": terms}
                )

        partial_sums = rows.mapInArrow(
            compute_partial_sums, "term bigint, value double"
        )
        term_sums = (
            partial_sums.groupBy("term").agg(F.sum("value").alias("value")).toArrow()
        )
        totals = np.zeros(len(group_keys) * n_terms)
        totals[term_sums["term"].to_numpy()] = term_sums["value"].to_numpy()
        return totals.reshape(len(group_keys), n_terms)

    weights, converged = minimise(
        aggregate_loss_terms, len(group_keys), len(names), max_iterations
    )
    log_level = logging.INFO if converged.all() else logging.WARNING
    logger.log(
        log_level, "%d of %d logistic fits converged", converged.sum(), len(group_keys)
    )
    records = [
        (group_key, name, weight, has_converged)
        for group_key, model_weights, has_converged in zip(
            group_keys, weights.tolist(), converged.tolist()
        )
        for name, weight in zip(names, model_weights)
    ]
    return create_small_dataframe(spark, records, f"{key} bigint, {_WEIGHTS}")


def _to_model_table(weights: DataFrame) -> DataFrame:
    """Add no-op imputation and scaling parameters, since the features were imputed and scaled before fitting."""
    return weights.withColumns(
        {"fill_value": F.lit(0.0), "scale_min": F.lit(0.0), "scale_range": F.lit(1.0)}
    )
