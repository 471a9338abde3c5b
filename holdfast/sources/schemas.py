"""Explicit schemas for the input tables. Schema inference is never used."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_FLAG, _TIME = BooleanType(), TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SUBSCRIBER_FIELDS = dict(
    customer_id=_TEXT,
    gender=_TEXT,
    senior_citizen=_INT,
    partner=_TEXT,
    dependents=_TEXT,
    tenure=_INT,
    phone_service=_TEXT,
    multiple_lines=_TEXT,
    internet_service=_TEXT,
    online_security=_TEXT,
    online_backup=_TEXT,
    device_protection=_TEXT,
    tech_support=_TEXT,
    streaming_tv=_TEXT,
    streaming_movies=_TEXT,
    contract=_TEXT,
    paperless_billing=_TEXT,
    payment_method=_TEXT,
    monthly_charges=_DOUBLE,
    total_charges=_TEXT,
    churn=_TEXT,
)

SCHEMAS = {
    "subscribers": _build_schema(**_SUBSCRIBER_FIELDS),
    "subscriber_uploads": _build_schema(
        record_id=_LONG,
        deployment_id=_LONG,
        uploaded_at=_TIME,
        received_at=_TIME,
        **_SUBSCRIBER_FIELDS
    ),
    "raw_files": _build_schema(
        file_id=_LONG, deployment_id=_LONG, object_key=_TEXT, modified_at=_TIME
    ),
    "raw_lines": _build_schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT),
    "run_log": _build_schema(deployment_id=_LONG, line_no=_LONG, line_text=_TEXT),
    "model_metrics": _build_schema(
        deployment_id=_LONG,
        row_no=_LONG,
        ts=_TIME,
        model_name=_TEXT,
        accuracy=_DOUBLE,
        precision_score=_DOUBLE,
        recall_score=_DOUBLE,
        f1_score=_DOUBLE,
        roc_auc=_DOUBLE,
    ),
    "metric_samples": _build_schema(
        deployment_id=_LONG,
        ts=_TIME,
        received_at=_TIME,
        metric_name=_TEXT,
        model_name=_TEXT,
        metric_value=_DOUBLE,
        unit=_TEXT,
    ),
    "holdout_scores": _build_schema(
        run_id=_LONG,
        scored_at=_TIME,
        model_name=_TEXT,
        customer_id=_TEXT,
        actual=_INT,
        probability=_DOUBLE,
    ),
    "saved_logistic": _build_schema(
        feature_name=_TEXT,
        weight=_DOUBLE,
        fill_value=_DOUBLE,
        scale_min=_DOUBLE,
        scale_range=_DOUBLE,
    ),
    "saved_forest": _build_schema(
        node_id=_LONG,
        tree_id=_LONG,
        node_depth=_INT,
        is_leaf=_FLAG,
        feature_name=_TEXT,
        threshold=_DOUBLE,
        missing_left=_FLAG,
        left_id=_LONG,
        right_id=_LONG,
        churn_share=_DOUBLE,
    ),
}

SUBSCRIBER_COLUMNS = tuple(_SUBSCRIBER_FIELDS)
NUMERIC_COLUMNS = ("senior_citizen", "tenure", "monthly_charges", "total_charges")
# total_charges is numeric but ingested as a string, so it is in both NUMERIC_COLUMNS and STRING_COLUMNS.
STRING_COLUMNS = tuple(
    name for name, data_type in _SUBSCRIBER_FIELDS.items() if data_type == _TEXT
)
STORED_NUMERIC_COLUMNS = tuple(
    name for name in NUMERIC_COLUMNS if name not in STRING_COLUMNS
)
TEXT_COLUMNS = tuple(name for name in STRING_COLUMNS if name not in NUMERIC_COLUMNS)
CATEGORY_COLUMNS = tuple(name for name in TEXT_COLUMNS if name != "customer_id")
PREDICTOR_COLUMNS = tuple(name for name in CATEGORY_COLUMNS if name != "churn")

# An upload is a full snapshot of a deployment's customers.
UPLOAD_KEY = ("deployment_id", "uploaded_at")

# Maps metrics history columns to the metric names used in monitoring and tracking.
METRIC_NAMES = {
    "accuracy": "accuracy",
    "precision_score": "precision",
    "recall_score": "recall",
    "f1_score": "f1_score",
    "roc_auc": "roc_auc",
}
METRIC_COLUMNS = tuple(METRIC_NAMES)

LOGISTIC, FOREST = MODEL_NAMES = ("LogisticRegression", "RandomForest")
