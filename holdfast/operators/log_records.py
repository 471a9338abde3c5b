"""Parse log lines (``deployment_id``, ``line_no``, ``line_text``) into records and runs.

Lines may be delivered more than once; each ``(deployment_id, line_no)`` counts only once. Every
function drops unneeded lines and text before shuffling.
"""

import math
from collections.abc import Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdfast.functions import log_text
from holdfast.functions.numbers import parse_decimal
from holdfast.functions.times import seconds_between
from holdfast.operators.joins import flag_large_groups
from holdfast.operators.metrics import CONFUSION_CELLS
from holdfast.operators.ordering import (
    counter_blocks,
    get_latest_records,
    with_preceding_aggregates,
)
from holdfast.runtime import materialize, materialize_with_aggregates, rows_per_task

LINE_KEY = ("deployment_id", "line_no")
RUN_MARKERS = (log_text.RUN_STARTED, log_text.RUN_COMPLETED, log_text.RUN_FAILED)

_BLOCK_KEY = ("deployment_id", "block")
# Each task buffers lines for a sort, a window and both aggregation phases, and blocks are distributed
# unevenly across tasks, so target only this fraction of the usual rows per task.
_TASK_CAPACITY_FRACTION = 0.2

_MATRIX_HEADER_PATTERN = r"\AEVALUATION \[([^\]]*+)\]: confusion matrix=\z"
_COUNT_PAIR_PATTERN = r" *+([0-9]{1,18}) ++([0-9]{1,18}) *+"
_MATRIX_TOP_ROW_PATTERN = rf"\A *+\[ *+\[{_COUNT_PAIR_PATTERN}\] *+\z"
_MATRIX_BOTTOM_ROW_PATTERN = rf"\A *+\[{_COUNT_PAIR_PATTERN}\] *+\] *+\z"


def parse_timestamped_lines(log_df: DataFrame, *prefixes: str) -> DataFrame:
    """Parse ``ts`` and ``message`` from timestamped lines, without deduplicating.

    If ``prefixes`` are given, keep only messages that start with one of them.
    """
    text = F.col("line_text")
    if prefixes:
        # The substring filter is pushed down to the scan, so most lines skip the regex.
        log_df = log_df.filter(reduce(or_, map(text.contains, prefixes)))
    return (
        log_df.filter(log_text.is_log_line(text, *prefixes))
        .select(
            *LINE_KEY,
            log_text.parse_timestamp(text).alias("ts"),
            log_text.message_of(text).alias("message"),
        )
        .dropna(subset="ts")
    )


def get_latest_timestamped_lines(log_df: DataFrame, limit: int) -> DataFrame:
    """Return the keys of each deployment's latest ``limit`` timestamped lines, with a 1-based ``recency`` rank.

    Duplicate lines share a dense rank, so each task can apply the limit before the shuffle.
    """
    recency_window = Window.partitionBy("deployment_id").orderBy(
        F.desc("ts"), F.desc("line_no")
    )
    ranked_df = parse_timestamped_lines(log_df).select(
        *LINE_KEY, F.dense_rank().over(recency_window).alias("recency")
    )
    return ranked_df.filter(F.col("recency") <= limit).distinct()


def parse_with_preceding_max(lines: DataFrame, **max_exprs: Column) -> DataFrame:
    """Deduplicate parsed lines and add each expression's maximum over the deployment's preceding lines."""
    return _with_preceding_max(materialize(lines), max_exprs).drop(
        "block", "ends_block"
    )


def with_record_numbers(log_df: DataFrame) -> DataFrame:
    """Deduplicate lines and add ``record_no``, the number of the timestamped line that starts the record, if any.

    The result is partitioned by ``block``, a range of line numbers. ``ends_block`` marks each block's last line.
    """
    record_start = F.when(F.col("ts").isNotNull(), F.col("line_no"))
    lines = _with_preceding_max(
        log_df, {"record_no": record_start}, ts=log_text.stamp_time(F.col("line_text"))
    )
    return lines.withColumn("record_no", F.coalesce(record_start, "record_no"))


def build_record_fragments(lines: DataFrame) -> DataFrame:
    """Concatenate lines from :func:`with_record_numbers` into one fragment per record and block, without a shuffle.

    A fragment is ``whole`` if its record is known to start and end within the block. Each line that belongs
    to no record becomes a separate fragment.
    """
    orphan_key = F.when(F.isnull("record_no"), F.struct("line_no", "line_text")).alias(
        "_orphan"
    )
    fragments_df = lines.groupBy(*_BLOCK_KEY, "record_no", orphan_key).agg(
        F.min("line_no").alias("line_no"),
        F.max("ts").alias("ts"),
        _concat_lines_in_order("line_text").alias("text"),
        F.count("*").alias("line_count"),
        (F.max("ts").isNotNull() & ~F.bool_or("ends_block")).alias("whole"),
    )
    return fragments_df.drop("block", "_orphan")


def assemble_records(fragments_df: DataFrame) -> DataFrame:
    """Merge fragments into records with ``ts``, the full ``text`` and ``line_count``.

    Expects the materialized output of :func:`build_record_fragments`. Only fragments at block boundaries
    are shuffled, at most two per block.
    """
    fragments_df = fragments_df.dropna(subset="record_no")
    record_key = ["deployment_id", "record_no"]
    merged_df = (
        fragments_df.filter("NOT whole")
        .groupBy(*record_key)
        .agg(
            F.max("ts").alias("ts"),
            _concat_lines_in_order("text").alias("text"),
            F.sum("line_count").alias("line_count"),
        )
    )
    records_df = (
        fragments_df.filter("whole").select(*merged_df.columns).unionByName(merged_df)
    )
    return records_df.withColumnRenamed("record_no", "line_no")


def parse_run_end_lines(log_df: DataFrame) -> DataFrame:
    """Extract the status page fields from each line that contains a run end marker.

    Matching is by substring, so it also applies to lines without a timestamp and inside error messages.
    """
    text = F.col("line_text")
    run_ends_df = log_df.filter(
        text.contains(log_text.RUN_COMPLETED) | text.contains(log_text.RUN_FAILED)
    )
    return run_ends_df.select(
        *LINE_KEY,
        F.substring_index(text, log_text.SEPARATOR, 1).alias("last_run_timestamp"),
        F.when(text.contains("COMPLETED"), "success")
        .otherwise("failed")
        .alias("status"),
        parse_decimal(F.regexp_extract(text, r"in ([0-9.]++)s", 1)).alias(
            "duration_sec"
        ),
    ).distinct()


def last_status(run_ends_df: DataFrame) -> DataFrame:
    """Return each deployment's latest row from :func:`parse_run_end_lines`, with ``total_runs_logged``."""
    return get_latest_records(
        run_ends_df, ["deployment_id"], ["line_no"], total_runs_logged=F.count("*")
    )


def assign_lines_to_runs(lines: DataFrame, **max_exprs: Column) -> DataFrame:
    """Add the run's ``start_line_no`` to each line, dropping lines outside any run.

    ``lines`` must have a ``marker`` column. A run ends at its first end marker or, if it has none, before
    the next start. ``max_exprs`` are forwarded to :func:`parse_with_preceding_max` and computed in the same pass.
    """
    marker = F.col("marker")
    lines = parse_with_preceding_max(
        lines,
        _last_marker=F.when(marker.isNotNull(), F.struct("line_no", "marker")),
        **max_exprs,
    )
    start_line_no = F.when(marker == "started", F.col("line_no")).when(
        F.col("_last_marker.marker") == "started", F.col("_last_marker.line_no")
    )
    return (
        lines.withColumn("start_line_no", start_line_no)
        .dropna(subset="start_line_no")
        .drop("_last_marker")
    )


def runs(log_df: DataFrame) -> DataFrame:
    """Return one row per started run: timestamps, ``status``, exact ``duration_sec``, ``rows_text`` and ``error``."""
    message = F.col("message")
    marker = F.col("marker")
    ts = F.col("ts")
    row_count_text = F.regexp_extract(
        F.substr(message, F.lit(len(log_text.ROWS_READ) + 1)), r"\A[0-9]*+", 0
    )
    lines = parse_timestamped_lines(log_df, *RUN_MARKERS, log_text.ROWS_READ).select(
        *LINE_KEY,
        "ts",
        log_text.parse_run_status(message).alias("marker"),
        F.when(message.startswith(log_text.ROWS_READ), row_count_text).alias(
            "rows_text"
        ),
        F.when(
            message.startswith(log_text.RUN_FAILED),
            log_text.parse_error_message(message),
        ).alias("error"),
    )
    is_end = marker != "started"
    started_at = F.max(F.when(marker == "started", ts))
    ended_at = F.max(F.when(is_end, ts))
    return (
        assign_lines_to_runs(lines)
        .groupBy("deployment_id", "start_line_no")
        .agg(
            started_at.alias("started_at"),
            ended_at.alias("ended_at"),
            F.coalesce(F.max(F.when(is_end, marker)), F.lit("unfinished")).alias(
                "status"
            ),
            seconds_between(started_at, ended_at).alias("duration_sec"),
            F.min_by(
                "rows_text", F.when(F.isnotnull("rows_text"), F.col("line_no"))
            ).alias("rows_text"),
            F.max("error").alias("error"),
        )
    )


def compute_stage_durations(log_df: DataFrame) -> DataFrame:
    """Compute the duration in ``seconds`` of each ``stage`` executed by each successful run.

    When a message starts with a stage name, the time since the previous timestamped line is attributed to that stage.
    """
    message = F.col("message")
    stage = F.coalesce(
        *[F.when(message.startswith(name), name) for name in log_text.STAGES]
    )
    lines = parse_timestamped_lines(log_df).withColumns(
        {"marker": log_text.parse_run_status(message), "stage": stage}
    )
    lines = assign_lines_to_runs(
        lines.drop("message"), previous=F.struct("line_no", "ts")
    )
    elapsed_seconds = seconds_between(F.col("previous.ts"), F.col("ts"))
    stage_totals = {
        name: F.sum(F.when(F.col("stage") == name, elapsed_seconds))
        for name in log_text.STAGES
    }
    runs_df = lines.groupBy("deployment_id", "start_line_no").agg(
        F.bool_or(F.col("marker") == "success").alias("succeeded"),
        *[total.alias(name) for name, total in stage_totals.items()],
    )
    durations_df = runs_df.filter("succeeded").unpivot(
        ["deployment_id", "start_line_no"], list(stage_totals), "stage", "seconds"
    )
    return durations_df.dropna(subset="seconds")


def confusion_matrices(log_df: DataFrame) -> DataFrame:
    """Return one row per confusion matrix header, with the four counts if the next two lines are the matrix rows."""
    text = F.col("line_text")
    message = log_text.message_of(F.col("line_text"))
    is_header = text.endswith("confusion matrix=") & message.rlike(
        _MATRIX_HEADER_PATTERN
    )
    lines = log_df.select(
        *LINE_KEY,
        F.when(is_header, log_text.stamp_time(text)).alias("ts"),
        F.when(is_header, F.regexp_extract(message, _MATRIX_HEADER_PATTERN, 1)).alias(
            "model_name"
        ),
        _parse_matrix_row(text, _MATRIX_TOP_ROW_PATTERN).alias("upper"),
        _parse_matrix_row(text, _MATRIX_BOTTOM_ROW_PATTERN).alias("lower"),
    )
    # Group each header with the top rows that immediately follow it and the bottom row that terminates them.
    lines = parse_with_preceding_max(
        lines, opening=F.when(F.isnull("upper"), F.struct("line_no", "ts"))
    )
    follows_header = (
        F.isnotnull("opening.ts") & F.coalesce("upper", "lower").isNotNull()
    )
    header_line_no = F.when(F.isnotnull("ts"), F.col("line_no")).when(
        follows_header, F.col("opening.line_no")
    )
    matrices_df = (
        lines.withColumn("line_no", header_line_no)
        .dropna(subset="line_no")
        .groupBy(*LINE_KEY)
        .agg(
            F.max("ts").alias("ts"),
            F.max("model_name").alias("model_name"),
            F.when(
                F.count("upper") == 1, F.concat(F.max("upper"), F.max("lower"))
            ).alias("cells"),
        )
    )
    cells = [
        F.col("cells")[index].alias(name) for index, name in enumerate(CONFUSION_CELLS)
    ]
    return matrices_df.select(*LINE_KEY, "ts", "model_name", *cells)


def _with_preceding_max(
    lines: DataFrame, max_exprs: Mapping[str, Column], **derived_cols: Column
) -> DataFrame:
    """Deduplicate lines and add ``block``, ``ends_block`` and the maxima of ``max_exprs`` over preceding lines.

    ``lines`` is scanned twice and shuffled once. ``derived_cols`` are excluded from that shuffle and can be
    referenced in ``max_exprs``.
    """
    parent_block, block = counter_blocks("line_no")
    # Duplicates do not affect a maximum, so blocks can be aggregated before deduplication.
    block_stats_df = lines.withColumns(derived_cols).groupBy(
        "deployment_id", parent_block.alias("_larger"), block.alias("block")
    )
    max_aggs = [F.max(expr).alias(name) for name, expr in max_exprs.items()]
    block_stats_df = block_stats_df.agg(
        F.count("*").alias("count"), F.max("line_no").alias("_last_no"), *max_aggs
    )
    block_stats_df, (line_count,) = materialize_with_aggregates(
        block_stats_df, F.sum("count")
    )
    preceding_cols = {f"_earlier_{name}": F.col(name) for name in max_exprs}
    preceding_df = with_preceding_aggregates(
        block_stats_df,
        ["deployment_id"],
        ["block"],
        [F.col("_larger")],
        maxima=preceding_cols,
    )

    # This sort order makes duplicate lines adjacent.
    sort_cols = [
        "line_no",
        *(column for column in lines.columns if column not in LINE_KEY),
    ]
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy(*sort_cols)
    is_duplicate = reduce(
        and_,
        [
            F.lag(column).over(block_window).eqNullSafe(F.col(column))
            for column in sort_cols
        ],
    )
    partitioned_df = _partition_by_block(
        lines, block, block_stats_df, line_count or 0
    ).withColumns(derived_cols)
    partitioned_df = with_preceding_aggregates(
        partitioned_df, _BLOCK_KEY, sort_cols, [], maxima=max_exprs
    ).withColumn("_copy", is_duplicate)
    return (
        partitioned_df.filter("NOT _copy")
        .join(
            preceding_df.select(*_BLOCK_KEY, "_last_no", *preceding_cols),
            list(_BLOCK_KEY),
        )
        .withColumns({name: F.greatest(name, f"_earlier_{name}") for name in max_exprs})
        .withColumn("ends_block", F.col("line_no") == F.col("_last_no"))
        .drop("_copy", "_last_no", *preceding_cols)
    )


def _partition_by_block(
    lines: DataFrame, block: Column, block_counts_df: DataFrame, line_count: int
) -> DataFrame:
    """Repartition lines by deployment and block, and add the ``block`` column."""
    spark, columns = lines.sparkSession, lines.columns
    # Only duplicates can make a block too large for a task, so deduplicate oversized blocks before repartitioning.
    lines = flag_large_groups(
        lines.withColumn("block", block), block_counts_df, _BLOCK_KEY, "_flooded"
    )
    lines = (
        lines.filter("NOT _flooded")
        .unionByName(lines.filter("_flooded").distinct())
        .select(*columns)
    )
    # Sorted lines compress so well that Spark's byte-based partition sizing would put too many in one task.
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(line_count / (_TASK_CAPACITY_FRACTION * rows_per_task(spark))),
    )
    return lines.repartition(num_partitions, "deployment_id", block).withColumn(
        "block", block
    )


def _concat_lines_in_order(text_col: str) -> Column:
    """Join a group's text values with newlines in ``line_no`` order, or return null if all are null."""
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", text_col)))
    return F.when(F.count(text_col) > 0, F.array_join(sorted_lines[text_col], "\n"))


def _parse_matrix_row(line: Column, pattern: str) -> Column:
    counts = F.array(
        *[F.regexp_extract(line, pattern, group).cast("long") for group in (1, 2)]
    )
    return F.when(line.rlike(pattern), counts)
