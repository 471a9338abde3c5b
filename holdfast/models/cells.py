"""Condensing training rows into the cells that a decision tree can tell apart.

Trees split only at the edges of a few bins per feature, so all rows that share their bins can be
replaced by two counts. However many rows there are, they are read three times, and the trees are then
grown from a table that soon stops growing with them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdfast.operators.joins import fits_broadcast, with_group_values
from holdfast.operators.quantiles import equal_count_edges
from holdfast.runtime import materialize

# The bins per feature; also MLlib's own default.
BINS = 32

# A feature that is only ever 0 or 1 has no row in the table of edges.
_FLAG_THRESHOLD = 0.5


@dataclass(frozen=True)
class Cells:
    """``counts`` has each feature's bin number, from 1, and the cell's ``rows`` and ``churners``."""

    counts: DataFrame
    edges: DataFrame
    keys: Sequence[str]

    @classmethod
    def of(
        cls, rows: DataFrame, features: Sequence[str], keys: Sequence[str] = ()
    ) -> "Cells":
        """Condense rows of complete double features and a 0/1 ``label``, each group by its own edges."""
        is_flag = rows.agg(
            *[F.bool_and(F.col(name).isin(0.0, 1.0)) for name in features]
        ).first()
        wide = [name for name, flag in zip(features, is_flag) if not flag] or features[
            :1
        ]
        edges = materialize(equal_count_edges(rows, wide, BINS, keys))
        side_by_side = edges.groupBy(*keys).agg(
            *[
                F.max(F.when(F.col("column_name") == name, F.col("edges"))).alias(
                    f"_{name}_edges"
                )
                for name in wide
            ]
        )
        # A binary search, one comparison per step, which stays in generated code.
        binned = with_group_values(rows, side_by_side, keys).withColumns(
            {f"_{name}_bin": F.lit(1) for name in wide}
        )
        for step in (BINS >> halvings for halvings in range(1, BINS.bit_length())):
            passed = "_{0}_bin + if(get(_{0}_edges, _{0}_bin + {1} - 2) < {0}, {1}, 0)"
            binned = binned.withColumns(
                {f"_{name}_bin": F.expr(passed.format(name, step)) for name in wide}
            )
        numbers = {
            name: F.col(f"_{name}_bin") if name in wide else F.col(name) + 1
            for name in features
        }
        binned = binned.withColumns(
            {name: number.cast("byte") for name, number in numbers.items()}
        )
        counts = binned.groupBy(*keys, *features).agg(
            F.count("*").alias("rows"), F.sum("label").alias("churners")
        )
        return cls(materialize(counts), edges, keys)

    def in_feature_units(self, nodes: DataFrame) -> DataFrame:
        """Turn the thresholds of trees grown on the bin numbers into thresholds on the features."""
        edges = self.edges.withColumnRenamed("column_name", "feature_name")
        upper_edge = F.get("edges", F.floor("threshold").cast("int") - 1)
        threshold = F.when(F.col("is_leaf"), 0.0).otherwise(
            F.coalesce(upper_edge, F.lit(_FLAG_THRESHOLD))
        )
        # A forest's size is bounded, so no key is hot and a plain join will do.
        lookup = F.broadcast(edges) if fits_broadcast(edges) else edges
        joined = nodes.join(lookup, [*self.keys, "feature_name"], "left")
        return joined.withColumn("threshold", threshold).select(*nodes.columns)
