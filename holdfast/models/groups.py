"""Split training data into small groups that fit in a single task and large groups that do not."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import join_lookup, materialize_and_measure
from holdfast.runtime import materialize, rows_per_task

_FEW_GROUPS = 16


@dataclass(frozen=True)
class SizedGroups:
    """Training rows grouped by a bigint ``key``, with each group's row count in ``group_rows``."""

    key: str
    small_rows: DataFrame
    large_rows: DataFrame
    large_keys: list[int]

    @classmethod
    def of(cls, df: DataFrame, key: str) -> "SizedGroups":
        """Classify the groups in a stored or materialized ``df`` as small or large by the per-task row limit.

        Only the keys of large groups are collected to the driver: at most one per ``rows_per_task`` input rows.
        """
        sizes, _, can_broadcast = materialize_and_measure(
            df.groupBy(key).agg(F.count("*").alias("group_rows"))
        )
        is_large = F.col("group_rows") > rows_per_task(df.sparkSession)
        large_keys = sorted(row[key] for row in sizes.filter(is_large).collect())
        df = join_lookup(df, sizes, [key], small=can_broadcast)
        return cls(key, df.filter(~is_large), df.filter(is_large), large_keys)

    def waves(self, batch_size: int) -> list[tuple[list[int], DataFrame]]:
        """Return the sorted keys and rows of the large groups in batches of ``batch_size`` groups.

        With many groups, the rows are first repartitioned by key so that each task processes only a few groups.
        """
        df = self.large_rows
        if len(self.large_keys) > min(batch_size, _FEW_GROUPS):
            df = materialize(df.hint("rebalance", self.key))
        batches = [
            self.large_keys[start : start + batch_size]
            for start in range(0, len(self.large_keys), batch_size)
        ]
        return [
            (keys, df.filter(F.col(self.key).between(keys[0], keys[-1])))
            for keys in batches
        ]
