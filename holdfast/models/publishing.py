"""Convert trained models to score raw subscriber rows without a separate preprocessing step."""

from collections import deque
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdfast.features import (
    ENCODED_COLUMNS,
    ONE_HOT_FEATURES,
    SCALED_COLUMNS,
    Preparation,
)
from holdfast.models.logistic import INTERCEPT
from holdfast.models.serving import MAX_WEIGHTS
from holdfast.runtime import collect_bounded, create_small_dataframe
from holdfast.sources.schemas import SCHEMAS

_FLAG_NAMES = {
    name: f"{column}={value}" for name, (column, value) in ONE_HOT_FEATURES.items()
}
_FLAG_THRESHOLD = 0.5
_NODES_PER_TREE = 2**32


def logistic_for_raw_rows(model: DataFrame, preparation: Preparation) -> DataFrame:
    """Convert a model to the ``saved_logistic`` schema. A category flag's weight is its code times the feature weight."""
    weights = {row.feature_name: row.weight for row in model.collect()}
    unscaled_weights = {INTERCEPT: weights[INTERCEPT]} | {
        flag: weights[name] for name, flag in _FLAG_NAMES.items()
    }
    for name, flags in _get_category_flags(preparation).items():
        unscaled_weights |= {
            flag: code * weights[name] for code, flag in enumerate(flags) if code
        }
    numeric_rows = [
        (name, weights[name], *scaling)
        for name, scaling in _get_scaling_params(preparation).items()
    ]
    rows = [
        *numeric_rows,
        *((name, weight, 0.0, 0.0, 1.0) for name, weight in unscaled_weights.items()),
    ]
    return create_small_dataframe(
        model.sparkSession, rows, SCHEMAS["saved_logistic"]
    ).coalesce(1)


def forest_for_raw_rows(nodes: DataFrame, preparation: Preparation) -> DataFrame:
    """Convert a forest to the ``saved_forest`` schema, with trees numbered from 1.

    Thresholds are converted to raw units, and missing numeric values follow the median's branch. A split
    on category codes becomes a chain of flag splits, so categories unseen in training are treated as code 0.
    """
    scaling = _get_scaling_params(preparation)
    category_flags = _get_category_flags(preparation)
    schema = SCHEMAS["saved_forest"]

    def convert_tree(tree: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            list(_iter_raw_feature_nodes(tree.to_pylist(), scaling, category_flags)),
            to_arrow_schema(schema),
        )

    return nodes.groupBy("tree_id").applyInArrow(convert_tree, schema)


def _get_scaling_params(
    preparation: Preparation,
) -> dict[str, tuple[float, float, float]]:
    """Return the fill value, minimum and range used to impute and scale each numeric column."""
    return {
        row.column_name: (
            (row.median_value, row.min_value, row.max_value - row.min_value or 1.0)
            if row.column_name in SCALED_COLUMNS
            else (row.median_value, 0.0, 1.0)
        )
        for row in preparation.numbers.collect()
    }


def _get_category_flags(preparation: Preparation) -> dict[str, list[str]]:
    """Map each label-encoded feature to its category flag names, ordered by code."""
    codes_df = preparation.codes.where(F.col("column_name").isin(*ENCODED_COLUMNS))
    rows = sorted(
        collect_bounded(codes_df, MAX_WEIGHTS, "categories"), key=lambda row: row.code
    )
    return {
        f"{name}_enc": [
            f"{name}={row.category}" for row in rows if row.column_name == name
        ]
        for name in ENCODED_COLUMNS
    }


def _iter_raw_feature_nodes(
    tree: Sequence[dict],
    scaling: Mapping[str, tuple[float, float, float]],
    category_flags: Mapping[str, list[str]],
) -> Iterator[dict]:
    """Yield converted nodes breadth-first, tracking reachable category codes so no path tests a flag twice."""
    nodes_by_id = {node["node_id"]: node for node in tree}
    tree_id = tree[0]["tree_id"] + 1
    (root,) = (node for node in tree if node["node_depth"] == 0)
    all_codes = {name: range(len(flags)) for name, flags in category_flags.items()}
    queue = deque([(root, 0, all_codes)])
    node_id = tree_id * _NODES_PER_TREE
    while queue:
        node, depth, reachable_codes = queue.popleft()
        name, threshold = node["feature_name"], node["threshold"]
        left, right = (
            (nodes_by_id[node[side]], reachable_codes)
            for side in ("left_id", "right_id")
        )
        split = {"feature_name": _FLAG_NAMES.get(name, name)}
        if name in scaling:
            median, minimum, span = scaling[name]
            split |= {
                "threshold": minimum + threshold * span,
                "missing_left": (median - minimum) / span <= threshold,
            }
        elif name in reachable_codes:
            codes = reachable_codes[name]
            if not codes[0] <= threshold < codes[-1]:
                queue.appendleft(
                    (
                        (left if codes[0] <= threshold else right)[0],
                        depth,
                        reachable_codes,
                    )
                )
                continue
            split = {
                "feature_name": category_flags[name][codes[-1]],
                "threshold": _FLAG_THRESHOLD,
            }
            left, right = (node, reachable_codes | {name: codes[:-1]}), (
                right[0],
                reachable_codes | {name: codes[-1:]},
            )
        child_ids = (
            [node_id, node_id]
            if node["is_leaf"]
            else [node_id + len(queue) + 1, node_id + len(queue) + 2]
        )
        if not node["is_leaf"]:
            queue += [
                (child, depth + 1, child_codes) for child, child_codes in (left, right)
            ]
        position = {"node_id": node_id, "tree_id": tree_id, "node_depth": depth}
        yield node | split | position | {
            "left_id": child_ids[0],
            "right_id": child_ids[1],
        }
        node_id += 1
