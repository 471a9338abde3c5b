"""Small input tables with a high proportion of edge cases.

All data is synthetic, including the corrupted files and log lines.
"""

import math
import random
from datetime import datetime, timedelta

from holdfast.functions.csv_text import NULL_TOKENS
from holdfast.sources.schemas import METRIC_COLUMNS, SUBSCRIBER_COLUMNS, TEXT_COLUMNS
from holdfast.sources.synthetic import CATEGORY_PROBABILITIES

# Daylight saving time starts in North America during this night.
START_TIME = datetime(2024, 3, 10, 1, 30)
NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]
EDGE_CASE_TOTALS = [
    None,
    "",
    " ",
    "41d",
    "2F",
    "inf",
    "NaN",
    "1e999",
    "1_000",
    "1,204.50",
    "0x1F",
    "１２０",
    ".",
    "+",
    "1e",
    "12\n",
    "\t12",
    " 312.4 ",
    ".5",
    "905.",
    "+640",
    "-18.75",
    "1.25e3",
    "1E-2",
    "9" * 400,
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "yes",
    "No\xa0",
    "\xc9mile",
    "E\u0301mile",
    "\uff5e",
    "\U0001f600",
    "a=b",
    "NA",
    "x" * 300,
]
MODELS = ["LogisticRegression", "RandomForest"] * 3 + ["randomforest", ""]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    files, lines = _make_raw_files(rng)
    return {
        "subscribers": _make_subscribers(rng),
        "subscriber_uploads": _make_uploads(rng),
        "raw_files": files,
        "raw_lines": lines,
        "run_log": _log(rng),
        "model_metrics": _make_metrics_history(rng),
        "metric_samples": _make_metric_samples(rng),
        "holdout_scores": _make_scores(rng),
        "saved_logistic": _make_logistic_model(),
        "saved_forest": _make_forest_model(rng),
    }


def make_subscriber(
    rng: random.Random, edge_case_rate: float = 0.0, **overrides
) -> dict:
    """Generate a subscriber row whose churn probability decreases with tenure."""
    row = {
        column: rng.choice(list(probabilities))
        for column, probabilities in CATEGORY_PROBABILITIES.items()
    }
    tenure = rng.randint(0, 72)
    monthly_charges = round(rng.uniform(18, 120), 2)
    row |= {
        "customer_id": f"C{rng.randint(1, 400)}",
        "tenure": tenure,
        "monthly_charges": monthly_charges,
        "total_charges": f"{tenure * monthly_charges:.2f}",
        "churn": "Yes" if rng.random() < 0.8 - tenure / 100 else "No",
    }
    edge_case_values = {column: EDGE_CASE_STRINGS for column in TEXT_COLUMNS} | {
        "senior_citizen": [None, 2],
        "tenure": [None, -1, 12, 13, 72, 73, 999],
        "monthly_charges": [*NON_FINITE_VALUES, 0.0, -3.5, 80.0, 900.25],
        "total_charges": EDGE_CASE_TOTALS,
    }
    for column, options in edge_case_values.items():
        if rng.random() < (
            edge_case_rate / 8 if column in TEXT_COLUMNS else edge_case_rate
        ):
            row[column] = rng.choice(options)
    return row | overrides


def make_upload_rows(
    rows: list[dict], deployment_id: int, month: int, first_record_id: int
) -> list[dict]:
    timestamp = START_TIME + timedelta(days=30 * month)
    metadata = {
        "deployment_id": deployment_id,
        "uploaded_at": timestamp,
        "received_at": timestamp,
    }
    return [
        row | metadata | {"record_id": record_id}
        for record_id, row in enumerate(rows, first_record_id)
    ]


def _make_subscribers(rng):
    rows = [make_subscriber(rng, 0.15) for _ in range(300)]
    rows += [make_subscriber(rng, **{column: None}) for column in SUBSCRIBER_COLUMNS]
    rows += [make_subscriber(rng, total_charges=total) for total in EDGE_CASE_TOTALS]
    rows += [make_subscriber(rng, customer_id=None) for _ in range(45)]
    return rows + [rows[0]] * 150 + [dict.fromkeys(SUBSCRIBER_COLUMNS)]


def _make_uploads(rng):
    def make_rows(count, edge_case_rate=0.1, **overrides):
        return [make_subscriber(rng, edge_case_rate, **overrides) for _ in range(count)]

    def make_labelled_rows(count):
        return [
            make_subscriber(
                rng, 0.0, total_charges=rng.choice([" ", "10.5", "77", "4e2"])
            )
            for _ in range(count)
        ]

    # Each deployment's uploads, oldest first.
    uploads_by_deployment = {
        1: [
            make_rows(120),
            make_rows(60) + make_rows(50, customer_id="C1"),
            make_labelled_rows(150),
        ],
        2: [make_rows(15, tenure=None), make_labelled_rows(30)],
        3: [make_rows(20), make_rows(20, total_charges=" ")],
        4: [make_rows(1)],
        5: [
            make_rows(12, 0.0, tenure=5, monthly_charges=0.1),
            make_rows(12, churn="No"),
        ],
        6: [
            make_rows(9, contract=None),
            make_labelled_rows(25)
            + make_rows(2, gender=None)
            + make_rows(1, customer_id=None),
        ],
        7: [make_labelled_rows(25) + make_rows(2, churn="Pending", gender="Aardvark")],
        8: [make_rows(5, 0.0, churn="No") + make_rows(1, 0.0, churn="Yes")],
        -9: [make_rows(2, 0.0, churn="No") + make_rows(2, 0.0, churn="Yes")],
        2
        ** 40: [
            make_rows(30, 0.0, contract="One year"),
            make_rows(25, 0.0, contract="One year") + make_rows(20, 0.0, contract="x"),
        ],
    }
    rows = []
    for deployment_id, uploads in uploads_by_deployment.items():
        for month, upload in enumerate(uploads):
            rows += make_upload_rows(upload, deployment_id, month, len(rows))
    rng.shuffle(rows)
    return rows


def _make_raw_files(rng):
    header = ",".join(column.title().replace("_", "") for column in SUBSCRIBER_COLUMNS)
    fields = [
        *NULL_TOKENS,
        "none",
        "Null",
        " ",
        "7",
        " -7 ",
        "+1.5",
        "1e999",
        "41d",
        "é",
        '"a,b"',
        '"say ""hi"""',
        '""',
        '"NA"',
        '""""',
        '"12"',
        "a\rb",
        "back\\slash",
        '"' + "long, " * 3000 + '"',
    ]

    def make_record(num_fields):
        return ",".join(rng.choice(fields) for _ in range(num_fields))

    contents = [
        [header] + [make_record(21) for _ in range(90)],
        [
            "\ufeff" + header + "\r",
            "",
            "\r",
            make_record(21) + "\r",
            "\ufeff" + make_record(3),
            header,
            header,
        ],
        [
            "",
            "\ufeff",
            'Churn,extra,"ten_ure",TENURE,,customer_id',
            make_record(6),
            make_record(2),
            ",,,,,",
            "x",
        ],
        [header],
        ["", "\r"],
        [],
        ["a,b", "1,2", "1,2,3", "1,2,3,4"],
        ["a,b", "1,2,3", '1,"open', '1,b"c'],
        ['"a,b', "1"],
        ['a,"b,c",d"e,f', '"1"x,2'],
        ["whole,broken,absent,spaced,never", "1,1,1, ,", "+2,2.5,NA,1,", " 3 ,1e3,3,2"],
        ["one", "1", "\r\r", '"a" '],
        ["tenure", "1", "1"],
    ]
    files = []
    lines = [{"file_id": 999, "line_no": 1, "line_text": "unlisted"}]
    for file_id, content in enumerate(contents * 2):
        modified_at = START_TIME + timedelta(hours=rng.randint(0, 2))
        key = f"incoming/export é ({file_id}).csv"
        files.append(
            {
                "file_id": file_id,
                "deployment_id": file_id % 17,
                "object_key": key,
                "modified_at": modified_at,
            }
        )
        lines += [
            {"file_id": file_id, "line_no": 3 * n - 5, "line_text": text}
            for n, text in enumerate(content)
        ]
    rng.shuffle(lines)
    return files, lines


def _log(rng):
    matrix_header = "EVALUATION [RandomForest]: confusion matrix="
    messages = [
        *["PIPELINE RUN STARTED"] * 5,
        *[
            "PIPELINE RUN COMPLETED SUCCESSFULLY in 12.35s",
            "PIPELINE RUN COMPLETED in 3s",
        ]
        * 2,
        "PIPELINE RUN COMPLETED in 1.s",
        "PIPELINE RUN COMPLETED in 2s\r",
        "PIPELINE RUN COMPLETED in .s, in 4s",
        "PIPELINE RUN FAILED",
        "PIPELINE RUN FAILED:",
        "PIPELINE RUN FAILED:  job 17 is not COMPLETED in 30s | 4 ",
        "PIPELINE RUN FAILED: \tretry in 1.2.3s",
        "PIPELINE RUN FAILED badly: a: ٣",
        "pipeline run started",
        "saw PIPELINE RUN STARTED",
        "SCHEDULER: saw PIPELINE RUN FAILED: x",
        "",
        "====",
        "INGESTION: success | rows=5120 cols=21",
        "INGESTION: success | rows=007",
        "INGESTION: success | rows=many",
        "INGESTION: success | rows=" + "9" * 25,
        "INGESTION: fetched",
        "PREPROCESSING: gaps",
        "EDA: a | b",
        "EDAM",
        "TRAINING: ready",
        "MLOPS [x]",
        "EVALUATION [a]b]: confusion matrix=",
        matrix_header + " ",
        "EVALUATION [A]: {'model': 'A', 'accuracy': np.float64(0.83), 'precision': nan, 'roc_auc': 1e-2}",
        "EVALUATION []: {'accuracy': 0.5, 'precision': 0.25, 'recall': 1.0, 'f1_score': 0.4, 'roc_auc': 0.",
    ]
    unstructured_lines = [
        "",
        "Traceback (most recent call last):",
        "OSError: PIPELINE RUN FAILED in 5s",
        "[[1 2]",
        " [3 4]]",
        "2024-0",
        "2024-02-30 01:00:00,000 | INFO | PIPELINE RUN STARTED",
        "2024-02-03 24:00:00,000 | INFO | " + matrix_header,
        "2024-02-03 01:00:00,000 | info | PIPELINE RUN COMPLETED",
        "2024-02-03 01:00:00,000 | INFO |",
        "a\u2028b\r",
    ]
    matrices = [
        ["[[10 2]", " [ 3 40]]"],
        [" [ [ 5  0 ] ", "[ 0 0 ] ] "],
        ["[[1 2]"],
        ["[[1 2]", "[[1 2]", "[3 4]]"],
        [],
        ["[3 4]]", "[[1 2]"],
        ["[[1 2]", "", "[3 4]]"],
        [f"[[{'1' * 19} 2]", "[3 4]]"],
        ["[[1 2]", "[3 4]]", "[5 6]]"],
    ]
    # Large gaps in line numbers make records and runs span the blocks that the log is split into.
    line_increments = [1] * 6 + [2, 2**13, 2**14, 2**15, 2**33, 2**35]
    time_deltas_ms = [
        0,
        5,
        1005,
        2995,
        40_000,
        115_000,
        120_000,
        125_001,
        180_000,
        86_400_000,
        -1005,
        -70_000,
    ]
    rows = []
    for deployment_id, min_lines in {1: 900, 2: 120, 3: 40, 4: 3, 50: 0}.items():
        timestamp = START_TIME
        lines = unstructured_lines[:2]
        while len(lines) < min_lines:
            timestamp += timedelta(milliseconds=rng.choice(time_deltas_ms))
            prefix = f"{timestamp:%Y-%m-%d %H:%M:%S},{timestamp.microsecond // 1000:03d} | {rng.choice(['INFO', 'E'])} | "
            if rng.random() < 0.1:
                lines += [prefix + matrix_header, *rng.choice(matrices)]
            else:
                lines += [
                    prefix + rng.choice(messages),
                    *rng.choices(unstructured_lines, k=rng.choice([0, 0, 0, 1, 3])),
                ]
        line_no = -(2**36)
        for text in lines:
            line_no += rng.choice(line_increments)
            rows += [
                {"deployment_id": deployment_id, "line_no": line_no, "line_text": text}
            ] * rng.choice([1, 1, 3])
    rng.shuffle(rows)
    return rows


def _make_metrics_history(rng):
    rows, row_no = [], 0
    for _ in range(200):
        row_no += rng.choice([1, 1, 2**14, 2**34])
        timestamp = rng.choice(
            [None] + [START_TIME + timedelta(minutes=rng.randint(0, 99))] * 9
        )
        metrics = {
            name: rng.choice([*NON_FINITE_VALUES, 0.0] + [round(rng.random(), 4)] * 12)
            for name in METRIC_COLUMNS
        }
        key = {"deployment_id": rng.choice([1, 1, 1, 2, 60]), "row_no": row_no}
        rows.append(
            key | {"ts": timestamp, "model_name": rng.choice([*MODELS, None])} | metrics
        )
    return rows + [
        {"deployment_id": 61, "row_no": 1},
        {"deployment_id": 62, "row_no": 1, "model_name": "RandomForest"},
    ]


def _make_metric_samples(rng):
    names = [
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "roc_auc",
        "run_duration_sec",
        "rows_processed",
        "run_success",
        "Accuracy",
    ]
    offsets = [
        0,
        119.999999,
        120,
        240,
        3600,
        86_400,
        5 * 86_400,
        -(60 * 365 * 86_400 + 1),
    ]
    rows = [
        {
            "deployment_id": rng.choice([1, 1, 2, 3]),
            "ts": START_TIME + timedelta(seconds=rng.choice(offsets)),
            "received_at": START_TIME + timedelta(seconds=rng.randint(0, 2)),
            "metric_name": rng.choice(names),
            "model_name": rng.choice([*MODELS, None, None, None]),
            "metric_value": rng.choice(
                [math.nan, math.inf, 0.5, 0.5, 1.0, rng.random(), -rng.random()]
            ),
        }
        for _ in range(700)
    ]
    return rows + rows[:50]


def _make_scores(rng):
    def sample_probability():
        near_tie = 0.7 + rng.randint(0, 50) * 1e-13
        valid_values = [
            rng.random(),
            round(rng.random(), 1),
            rng.random() ** 40,
            near_tie,
        ]
        return rng.choice(
            [*NON_FINITE_VALUES, -0.1, 1.5, 0.0, -0.0, 0.5, 1.0] + valid_values * 5
        )

    rows = [
        {
            "run_id": rng.choice([1, 1, 1, 2, 3, -4, 2**40]),
            "scored_at": START_TIME + timedelta(days=rng.choice([0, 0, 22, 300])),
            "model_name": rng.choice(MODELS),
            "actual": rng.choice([0, 0, 0, 0, 1, 1, 1, 2, None]),
            "probability": sample_probability(),
        }
        for _ in range(900)
    ]
    base_row = {
        "scored_at": START_TIME,
        "model_name": "Lone",
        "actual": 1,
        "probability": 0.5,
    }
    # One correct prediction in 32 gives 0.03125, an exact tie when rounding to four decimals.
    rounding_tie_rows = [
        base_row
        | {"run_id": 6, "model_name": "Half", "probability": 0.9 if n == 0 else 0.1}
        for n in range(32)
    ]
    return rows + rows[:60] + rounding_tie_rows + [base_row | {"run_id": 5}]


def _make_logistic_model():
    weights = [
        ("intercept", -0.5, 0.0, 0.0, 1.0),
        ("tenure", -1.5, 27.0, 1.0, 70.0),
        ("senior_citizen", 0.4, 0.0, 0.0, 1.0),
        ("monthly_charges", 0.6, 66.4, 17.5, 131.25),
        ("total_charges", -0.45, 1410.35, 17.5, 9020.6),
        ("contract=Two year", -1.4, 0.0, 0.0, 1.0),
        ("gender=a=b", 2.0, 0.0, 0.0, 1.0),
        ("partner=", 1.0, 0.0, 0.0, 1.0),
    ]
    return [
        dict(
            zip(
                ["feature_name", "weight", "fill_value", "scale_min", "scale_range"],
                row,
            )
        )
        for row in weights
    ]


def _make_forest_model(rng):
    splits = [
        ("tenure", 12.0),
        ("monthly_charges", 80.0),
        ("total_charges", 640.0),
        ("senior_citizen", 0.0),
        ("contract=One year", 0.5),
        ("gender=a=b", 0.5),
    ]
    nodes = []
    node_ids = iter(rng.sample(range(-500, 500), 1000))

    def add_subtree(tree_id, depth, height):
        node_id, is_leaf = next(node_ids), height == 0
        feature, threshold = ("", 0.0) if is_leaf else rng.choice(splits)
        children = (
            [node_id] * 2
            if is_leaf
            else [add_subtree(tree_id, depth + 1, h) for h in (height - 1, height // 2)]
        )
        nodes.append(
            {
                "node_id": node_id,
                "tree_id": tree_id,
                "node_depth": depth,
                "is_leaf": is_leaf,
                "feature_name": feature,
                "threshold": threshold,
                "missing_left": rng.random() < 0.5,
                "left_id": children[0],
                "right_id": children[1],
                "churn_share": rng.random(),
            }
        )
        return node_id

    for tree_id, height in enumerate([0, 1, 3, 5, 8]):
        add_subtree(tree_id, 0, height)
    return nodes
