"""Binary classification metrics, computed from an ``actual`` label and the predicted ``probability`` of class 1."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions.numbers import rounded_fraction, log_scale_bucket
from holdfast.operators.joins import flag_large_groups, join_lookup
from holdfast.runtime import materialize

THRESHOLD = 0.5
METRIC_DIGITS = 4
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_AUC_HISTOGRAM_BINS = 4096


def predicted_class(probability: Column) -> Column:
    """Return 1 if the probability exceeds the threshold, else 0."""
    return (probability > THRESHOLD).cast("int")


def usable_scores(scores_df: DataFrame) -> DataFrame:
    """Keep rows with a label of 0 or 1 and a probability in [0, 1]."""
    return scores_df.filter(
        F.col("actual").isin(0, 1) & F.col("probability").between(0.0, 1.0)
    )


def confusion_counts(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn``, ``fp``, ``fn`` and ``tp`` per group. Supports streaming DataFrames."""
    return scores_df.groupBy(*keys).agg(*_confusion_count_columns())


def unpivot_confusion_counts(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unpivot each group's confusion counts into four rows of ``actual``, ``predicted`` and ``row_count``."""
    cells = [
        F.struct(
            F.lit(actual).alias("actual"),
            F.lit(predicted).alias("predicted"),
            F.col(cell).alias("row_count"),
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    return counts_df.select(*keys, F.inline(F.array(*cells)))


def with_classification_metrics(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall and F1 to confusion counts; a zero denominator gives 0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_CELLS)
    fractions = {
        "accuracy": (tp + tn, tn + fp + fn + tp),
        "precision_score": (tp, tp + fp),
        "recall_score": (tp, tp + fn),
        "f1_score": (2 * tp, 2 * tp + fp + fn),
    }
    return counts_df.withColumns(
        {
            name: F.coalesce(rounded_fraction(*parts, METRIC_DIGITS), F.lit(0.0))
            for name, parts in fractions.items()
        }
    )


def evaluate(
    scores_df: DataFrame, keys: Sequence[str], group_counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute ``test_rows``, the confusion counts and the five rounded metrics per group in a single scan.

    For stored or materialized scores, pass ``group_counts_df`` with each group's row ``count``. Most scores
    are then shuffled only once, at the cost of up to two extra scans if a group is too large for one task.
    """
    return with_classification_metrics(
        _count_concordant_pairs(scores_df, keys, group_counts_df)
    ).select(
        *keys,
        (_positives() + _negatives()).alias("test_rows"),
        *CONFUSION_CELLS,
        "accuracy",
        "precision_score",
        "recall_score",
        "f1_score",
        rounded_fraction(F.col("_half_wins"), 2 * _pairs(), METRIC_DIGITS).alias(
            "roc_auc"
        ),
    )


def exact_roc_auc(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC per group, or null if either class is absent.

    The AUC is the fraction of positive-negative pairs in which the positive row has the
    higher probability, with ties counted as half.
    """
    return _count_concordant_pairs(scores_df, keys).select(*keys, *_auc_columns())


def estimate_roc_auc(
    scores_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Estimate the ROC AUC per group to within ``tolerance`` from a histogram of the probabilities.

    Only pairs in the same bin can be miscounted, each by half a pair, so the histogram also provides an
    error bound. Groups whose bound exceeds ``tolerance`` fall back to the exact computation.
    """
    probability = F.col("probability")
    bins_df = scores_df.groupBy(
        *keys, F.floor(probability * _AUC_HISTOGRAM_BINS).alias("_order")
    ).agg(
        *_confusion_count_columns(),
        (F.min(probability) < F.max(probability)).alias("_mixed"),
    )
    bins_df = bins_df.withColumns(
        {
            "_half_wins": _pairs(),
            "_doubtful": F.when(F.col("_mixed"), _pairs()).otherwise(0),
        }
    )
    within_tolerance = F.col("_doubtful") <= 2 * tolerance * _pairs()
    estimates_df = materialize(
        _roll_up_pair_counts(bins_df, keys, None, "_doubtful").withColumn(
            "_sure", within_tolerance
        )
    )
    auc_df = estimates_df.filter("_sure").select(*keys, *_auc_columns())
    fallback_keys_df = estimates_df.filter("NOT _sure").select(*keys)
    if fallback_keys_df.isEmpty():
        return auc_df
    return auc_df.unionByName(
        exact_roc_auc(join_lookup(scores_df, fallback_keys_df, keys, "left_semi"), keys)
    )


def _count_concordant_pairs(
    scores_df: DataFrame, keys: Sequence[str], group_counts_df: DataFrame | None = None
) -> DataFrame:
    """Compute confusion counts and ``_half_wins`` (2 per concordant pair, 1 per tied pair) per group.

    Pairs are counted without being enumerated, first within probability buckets and then across them. A
    bucket's scores are sorted together only if its row count is known to fit in one task.
    """
    if group_counts_df is None:
        return _roll_up_pair_counts(
            _count_pairs_by_aggregation(scores_df, keys), keys, None
        )
    bucket_keys = [*keys, "_range"]
    bucket = _wide_range(_narrow_range(F.col("probability")))
    scores_df = flag_large_groups(scores_df, group_counts_df, keys, "_large")
    # If a group fits in one task, put all of its probabilities above zero in a single bucket.
    scores_df = scores_df.withColumn(
        "_range", F.when(F.col("_large"), bucket).otherwise(F.least(bucket, F.lit(1)))
    )
    scores_df = flag_large_groups(
        scores_df,
        scores_df.filter("_large").groupBy(*bucket_keys).count(),
        bucket_keys,
        "_crowded",
    )
    unskewed_df = scores_df.filter("NOT _crowded")
    skewed_df = scores_df.filter("_crowded")
    return _roll_up_pair_counts(
        _count_pairs_by_sorting(unskewed_df, keys).unionByName(
            _count_pairs_by_aggregation(skewed_df, keys)
        ),
        keys,
        None,
    )


def _count_pairs_by_sorting(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion and concordant pair counts within each ``_range``, using one shuffle and one sort."""
    # Columns with repeated values compress better in the shuffle when they are adjacent.
    scores_df = scores_df.select(*keys, "_range", "actual", "probability")
    has_score = F.isnotnull("probability")
    is_positive = has_score & (F.col("actual") == 1)
    is_negative = has_score & (F.col("actual") == 0)
    cumulative_window = Window.partitionBy(*keys, "_range").orderBy("probability")
    # Concordant minus discordant pairs. A tied pair is counted from both of its rows and cancels out.
    margin = F.when(is_positive, F.count_if(is_negative).over(cumulative_window))
    margin = margin.when(
        is_negative, -F.count_if(is_positive).over(cumulative_window)
    ).otherwise(0)
    grouped = scores_df.withColumn("_margin", margin).groupBy(
        *keys, F.col("_range").alias("_order")
    )
    counts_df = grouped.agg(
        *_confusion_count_columns(), F.sum("_margin").alias("_margin")
    )
    return counts_df.withColumn("_half_wins", _pairs() + F.col("_margin")).drop(
        "_margin"
    )


def _count_pairs_by_aggregation(scores_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute confusion and concordant pair counts within each wide bucket, regardless of its size.

    Aggregates by distinct probability, then by narrow bucket, then by wide bucket, with one shuffle per level.
    """
    counts_df = scores_df.groupBy(*keys, F.col("probability").alias("_order")).agg(
        *_confusion_count_columns()
    )
    counts_df = counts_df.withColumn("_half_wins", _pairs())
    for bucket_fn in (_narrow_range, _wide_range):
        counts_df = _roll_up_pair_counts(counts_df, keys, bucket_fn(F.col("_order")))
    return counts_df


def _narrow_range(probability: Column) -> Column:
    return log_scale_bucket(probability, 2**24)


def _wide_range(narrow_range: Column) -> Column:
    return F.shiftright(narrow_range, 16)


def _roll_up_pair_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    parent_bucket: Column | None,
    *extra_sum_cols: str
) -> DataFrame:
    """Roll counts up to ``parent_bucket``, or to whole groups if it is None, adding concordant pairs across rows."""
    group_cols = list(keys)
    if parent_bucket is not None:
        counts_df = counts_df.withColumn("_range", parent_bucket)
        group_cols = [*keys, "_range"]
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_order")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_negatives = F.coalesce(
        F.sum(_negatives()).over(preceding_window), F.lit(0)
    )
    counts_df = counts_df.withColumn(
        "_half_wins", F.col("_half_wins") + 2.0 * _positives() * preceding_negatives
    )
    sum_aggs = [
        F.sum(column).alias(column)
        for column in (*CONFUSION_CELLS, "_half_wins", *extra_sum_cols)
    ]
    return (
        counts_df.groupBy(*group_cols)
        .agg(*sum_aggs)
        .withColumnRenamed("_range", "_order")
    )


def _confusion_count_columns() -> list[Column]:
    prediction = predicted_class(F.col("probability"))
    return [
        F.count_if((F.col("actual") == actual) & (prediction == predicted)).alias(cell)
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]


def _auc_columns() -> list[Column]:
    auc = F.try_divide("_half_wins", 2 * _pairs())
    return [
        _positives().alias("positives"),
        _negatives().alias("negatives"),
        auc.alias("roc_auc"),
    ]


def _positives() -> Column:
    return F.col("fn") + F.col("tp")


def _negatives() -> Column:
    return F.col("tn") + F.col("fp")


def _pairs() -> Column:
    """Return the number of positive-negative pairs as a double to avoid overflow.

    The result is exact up to 100 million rows and accurate to 15 significant digits beyond that.
    """
    return _positives().cast("double") * _negatives()
