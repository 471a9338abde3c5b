"""Feature engineering for raw CSV files, using each file's own schema and statistics.

Numeric features are ``total_charges`` and every column inferred as numeric, even if it is not in the
subscriber schema. They come first, in file order, and are median-imputed, with tenure and the charges
scaled to [0, 1]. Next come three label-encoded columns and three one-hot encoded columns (first
category dropped). The label is the encoded ``churn`` column.

A file is rejected if it lacks a required column, if tenure or the monthly charge is not numeric, or if
a missing value cannot be imputed. All files are processed together. Per-file metadata is joined to
the raw lines before they are expanded into fields and features, which are many times larger.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.features import ENCODED_COLUMNS, ONE_HOT_COLUMNS, SCALED_COLUMNS
from holdfast.functions.csv_text import field_value
from holdfast.functions.numbers import parse_decimal, ratio_or_zero
from holdfast.operators.cleaning import fit_numeric_stats
from holdfast.operators.csv_records import (
    infer_types,
    read_fields,
    read_headers,
    with_column_indexes,
)
from holdfast.operators.encoding import apply_category_codes, fit_category_codes
from holdfast.operators.joins import join_lookup, materialize_and_measure
from holdfast.runtime import run_concurrently, materialize
from holdfast.sources.schemas import SUBSCRIBER_COLUMNS

COLUMN_KEY = ("file_id", "column_position")

_CATEGORICAL_COLUMNS = (*ENCODED_COLUMNS, *ONE_HOT_COLUMNS, "churn")
_REQUIRED_COLUMNS = (*SCALED_COLUMNS, *_CATEGORICAL_COLUMNS)
# Files with more categories than this are encoded with a join instead of collecting the categories into one row.
_MAX_LISTED_CATEGORIES = 256


@dataclass(frozen=True)
class PreparedFiles:
    """The readable files, before and after preprocessing.

    * ``columns``: one row per file and column position, with ``name``, ``inferred_type``, ``missing_count``,
      ``is_numeric`` and, for numeric columns, the median and range.
    * ``cells``: one row per record and column, with its ``text`` and, for numeric columns, its parsed ``number``.
    * ``codes``: the category codes of each file.
    * ``refused``: the rejected files, with the rejection ``reason``.
    * ``records``: the records of accepted files, with their ``fields``, the seven categorical columns, the three
      scaled columns, the ``features`` array and the ``label``.
    * ``feature_names``: each file's ``feature_name`` for every 1-based ``feature_no``.
    * ``feature_values``: one row per record and feature, with its number, name, ``feature_value`` and ``label``.
    """

    columns: DataFrame
    cells: DataFrame
    codes: DataFrame
    refused: DataFrame
    records: DataFrame
    feature_names: DataFrame
    feature_values: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, files: DataFrame) -> "PreparedFiles":
        """Preprocess the ``lines`` of the ``files`` that passed :func:`validate_csv_files`."""
        headers = materialize(
            with_column_indexes(read_headers(lines, files), SUBSCRIBER_COLUMNS)
        )
        layouts = headers.select("file_id", "header_line_no", "indexes")

        def fit_column_stats() -> tuple[DataFrame, DataFrame]:
            columns = materialize(_columns(lines, headers))
            cells = _parse_cells(lines, headers, columns)
            stats = fit_numeric_stats(
                cells.filter("is_numeric"),
                ["number"],
                COLUMN_KEY,
                columns.filter("is_numeric"),
            )
            return (
                materialize(
                    columns.join(stats.drop("column_name"), list(COLUMN_KEY), "left")
                ),
                cells,
            )

        (columns, cells), codes = run_concurrently(
            lines.sparkSession,
            fit_column_stats,
            lambda: fit_category_codes(
                _with_categories(read_fields(lines, layouts)),
                _CATEGORICAL_COLUMNS,
                ["file_id"],
            ),
        )
        specs = materialize(_build_preprocessing_specs(columns, codes))
        valid_specs = specs.filter(F.isnull("reason")).drop("reason")
        feature_names = _feature_names(valid_specs, codes)
        ordered_names = F.sort_array(
            F.collect_list(F.struct("feature_no", "feature_name"))
        )["feature_name"]
        named_specs = valid_specs.join(
            feature_names.groupBy("file_id").agg(ordered_names.alias("names")),
            "file_id",
        )
        records = _with_features(_encode_records(lines, layouts, named_specs, codes))
        rejected_files = specs.dropna(subset="reason").select("file_id", "reason")
        return cls(
            columns,
            cells,
            codes,
            rejected_files,
            records.drop("names"),
            feature_names,
            _feature_values(records),
        )


def _columns(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Return per-file column metadata. ``role`` is the matching subscriber column, if any."""
    typed = infer_types(lines, headers).join(
        headers.select("file_id", "indexes", "row_count"), "file_id"
    )
    schema_position = F.array_position("indexes", F.col("column_position") - 1)
    typed = typed.withColumn(
        "role",
        F.get(F.lit(list(SUBSCRIBER_COLUMNS)), (schema_position - 1).cast("int")),
    )
    role = F.col("role")
    may_be_numeric = role.isNull() | ~role.isin("customer_id", *_CATEGORICAL_COLUMNS)
    is_numeric = role.eqNullSafe("total_charges") | (
        may_be_numeric & (F.col("inferred_type") != "text")
    )
    metadata = typed.withColumns(
        {"name": F.coalesce(role, "column_name"), "is_numeric": is_numeric}
    )
    return metadata.drop("indexes", "column_name")


def _parse_cells(lines: DataFrame, headers: DataFrame, columns: DataFrame) -> DataFrame:
    ordered_flags = F.sort_array(
        F.collect_list(F.struct("column_position", "is_numeric"))
    )["is_numeric"]
    numeric_masks = columns.groupBy("file_id").agg(ordered_flags.alias("are_numeric"))
    records = read_fields(
        lines,
        headers.select("file_id", "header_line_no").join(numeric_masks, "file_id"),
    )
    fields = records.select(
        "file_id",
        "line_no",
        "are_numeric",
        F.posexplode("fields").alias("index", "field"),
    )
    cells = fields.withColumns(
        {
            "column_position": F.col("index") + 1,
            "is_numeric": F.get("are_numeric", "index"),
        }
    )
    return cells.select(
        *COLUMN_KEY,
        "line_no",
        "is_numeric",
        field_value(F.col("field")).alias("text"),
        F.when(F.col("is_numeric"), parse_decimal(F.col("field"))).alias("number"),
    )


def _with_categories(records: DataFrame) -> DataFrame:
    return records.withColumns(
        {
            name: F.get("fields", F.get("indexes", SUBSCRIBER_COLUMNS.index(name)))
            for name in _CATEGORICAL_COLUMNS
        }
    )


def _build_preprocessing_specs(columns: DataFrame, codes: DataFrame) -> DataFrame:
    """Return each file's rejection ``reason``, ordered numeric stats (``numbers``) and one-hot vector sizes."""
    role = F.col("role")
    is_numeric = F.col("is_numeric")

    def error_if_any(message: str, names: Column) -> Column:
        return F.when(
            F.size(names) > 0,
            F.concat(F.lit(f"{message}: "), F.array_join(F.sort_array(names), ",")),
        )

    cannot_impute = F.when(is_numeric, F.isnull("median_value")).otherwise(
        F.col("missing_count") > 0
    )
    reason = F.coalesce(
        error_if_any(
            "columns are absent",
            F.array_except(F.lit(list(_REQUIRED_COLUMNS)), F.collect_list(role)),
        ),
        error_if_any(
            "columns are not numeric",
            F.collect_list(F.when(role.isin(*SCALED_COLUMNS) & ~is_numeric, role)),
        ),
        error_if_any(
            "values are still missing in",
            F.collect_list(F.when(cannot_impute, F.col("name"))),
        ),
    )
    column_stats = F.struct(
        "column_position", "name", "role", "median_value", "min_value", "max_value"
    )
    numeric_stats = F.sort_array(F.collect_list(F.when(is_numeric, column_stats)))
    one_hot_sizes = [
        F.max(F.when(F.col("column_name") == name, F.col("code"))).alias(
            f"{name}_flags"
        )
        for name in ONE_HOT_COLUMNS
    ]
    specs = columns.groupBy("file_id").agg(
        reason.alias("reason"), numeric_stats.alias("numbers")
    )
    return specs.join(codes.groupBy("file_id").agg(*one_hot_sizes), "file_id", "left")


def _encode_records(
    lines: DataFrame, layouts: DataFrame, specs: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return the records of the files in ``specs``, each with its file's spec and its category codes."""
    category_counts = codes.groupBy("file_id").count()
    high_cardinality_files, has_high_cardinality, _ = materialize_and_measure(
        category_counts.filter(F.col("count") > _MAX_LISTED_CATEGORIES).select(
            "file_id"
        )
    )

    def collect_categories(name: str) -> Column:
        entry = F.when(F.col("column_name") == name, F.struct("code", "category"))
        return F.sort_array(F.collect_list(entry))["category"].alias(
            f"{name}_categories"
        )

    category_arrays = (
        codes.join(high_cardinality_files, "file_id", "left_anti")
        .groupBy("file_id")
        .agg(*map(collect_categories, _CATEGORICAL_COLUMNS))
    )
    records = _with_categories(
        read_fields(
            lines, layouts.join(specs, "file_id").join(category_arrays, "file_id")
        )
    )
    positions = {
        name: F.array_position(f"{name}_categories", F.col(name))
        for name in _CATEGORICAL_COLUMNS
    }
    records = records.withColumns(
        {
            f"{name}_enc": (position - 1).cast("int")
            for name, position in positions.items()
        }
    )
    if not has_high_cardinality:
        return records
    fallback_records = _with_categories(
        read_fields(lines, layouts.join(high_cardinality_files, "file_id"))
    )
    fallback_records = join_lookup(
        apply_category_codes(
            fallback_records, codes, _CATEGORICAL_COLUMNS, ["file_id"]
        ),
        specs,
        ["file_id"],
    )
    return records.select(*fallback_records.columns).unionByName(fallback_records)


def _with_features(records: DataFrame) -> DataFrame:
    def preprocess_numeric(stats: Column) -> Column:
        value = F.coalesce(
            parse_decimal(F.get("fields", stats["column_position"] - 1)),
            stats["median_value"],
        )
        scaled = ratio_or_zero(
            value - stats["min_value"], stats["max_value"] - stats["min_value"]
        )
        return F.when(stats["role"].isin(*SCALED_COLUMNS), scaled).otherwise(value)

    def one_hot_encode(name: str) -> Column:
        code, zero = F.col(f"{name}_enc"), F.lit(0.0)
        indicator = F.array_repeat(F.lit(1.0), F.least(code, F.lit(1)))
        return F.concat(
            F.array_repeat(zero, code - 1),
            indicator,
            F.array_repeat(zero, F.col(f"{name}_flags") - code),
        )

    encoded = F.array(
        *[F.col(f"{name}_enc").cast("double") for name in ENCODED_COLUMNS]
    )
    positions = {
        name: F.array_position("numbers.role", name).cast("int")
        for name in SCALED_COLUMNS
    }
    scaled = {
        name: F.element_at("values", position) for name, position in positions.items()
    }
    return records.withColumn(
        "values", F.transform("numbers", preprocess_numeric)
    ).select(
        "file_id",
        "line_no",
        "fields",
        *_CATEGORICAL_COLUMNS,
        *[value.alias(name) for name, value in scaled.items()],
        F.concat("values", encoded, *map(one_hot_encode, ONE_HOT_COLUMNS)).alias(
            "features"
        ),
        F.col("churn_enc").alias("label"),
        F.col("values").alias("numbers"),
        "names",
    )


def _feature_values(records: DataFrame) -> DataFrame:
    exploded_features = F.posexplode(F.arrays_zip("names", "features")).alias(
        "index", "feature"
    )
    return records.select("file_id", "line_no", "label", exploded_features).select(
        "file_id",
        "line_no",
        (F.col("index") + 1).alias("feature_no"),
        F.col("feature.names").alias("feature_name"),
        F.col("feature.features").alias("feature_value"),
        "label",
    )


def _feature_names(specs: DataFrame, codes: DataFrame) -> DataFrame:
    base_names = F.concat(
        "numbers.name", F.lit([f"{name}_enc" for name in ENCODED_COLUMNS])
    )
    base_df = specs.select(
        "file_id", F.posexplode(base_names).alias("index", "feature_name")
    )
    base_df = base_df.select(
        "file_id", (F.col("index") + 1).alias("feature_no"), "feature_name"
    )
    offset, offset_structs = F.size(base_names), []
    for name in ONE_HOT_COLUMNS:
        offset_structs.append(
            F.struct(F.lit(name).alias("column_name"), offset.alias("before"))
        )
        offset += F.col(f"{name}_flags")
    offsets = specs.select("file_id", F.inline(F.array(*offset_structs)))
    one_hot_df = codes.filter("code > 0").join(offsets, ["file_id", "column_name"])
    feature_no, name = F.col("before") + F.col("code"), F.concat_ws(
        "=", "column_name", "category"
    )
    return base_df.unionByName(
        one_hot_df.select(
            "file_id", feature_no.alias("feature_no"), name.alias("feature_name")
        )
    )
