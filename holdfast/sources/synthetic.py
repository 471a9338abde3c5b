"""Synthetic subscriber data of any size, for testing jobs before real data is available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.functions.draws import normal, uniform, weighted_choice
from holdfast.models.rules import simulated_churn
from holdfast.sources.schemas import SUBSCRIBER_COLUMNS

# Probability of each category value. Columns are sampled independently.
CATEGORY_PROBABILITIES = {
    "gender": {"Male": 0.5, "Female": 0.5},
    "senior_citizen": {0: 0.84, 1: 0.16},
    "partner": {"Yes": 0.5, "No": 0.5},
    "dependents": {"Yes": 0.3, "No": 0.7},
    "phone_service": {"Yes": 0.9, "No": 0.1},
    "multiple_lines": {"Yes": 0.42, "No": 0.48, "No phone service": 0.1},
    "internet_service": {"DSL": 0.34, "Fiber optic": 0.44, "No": 0.22},
    "online_security": {"Yes": 0.29, "No": 0.49, "No internet service": 0.22},
    "online_backup": {"Yes": 0.34, "No": 0.44, "No internet service": 0.22},
    "device_protection": {"Yes": 0.34, "No": 0.44, "No internet service": 0.22},
    "tech_support": {"Yes": 0.29, "No": 0.49, "No internet service": 0.22},
    "streaming_tv": {"Yes": 0.38, "No": 0.40, "No internet service": 0.22},
    "streaming_movies": {"Yes": 0.38, "No": 0.40, "No internet service": 0.22},
    "contract": {"Month-to-month": 0.55, "One year": 0.21, "Two year": 0.24},
    "paperless_billing": {"Yes": 0.59, "No": 0.41},
    "payment_method": {
        "Electronic check": 0.34,
        "Mailed check": 0.23,
        "Bank transfer (automatic)": 0.22,
        "Credit card (automatic)": 0.21,
    },
}

# Starting customer number, ranges for tenure and monthly charges, and the standard deviation of the
# noise added to their product to get total charges.
FIRST_CUSTOMER_NUMBER = 10_000
MAX_TENURE = 72
LOWEST_CHARGE, HIGHEST_CHARGE = 18, 120
TOTAL_CHARGES_NOISE = 50


def generate_subscribers(
    spark: SparkSession, num_rows: int = 3_000, seed: int = 42
) -> DataFrame:
    """Generate subscribers with churn simulated from the risk rules. Each row is determined by its ID and the seed."""
    row_id = F.col("id")
    monthly = LOWEST_CHARGE + uniform(row_id, seed, "monthly_charges") * (
        HIGHEST_CHARGE - LOWEST_CHARGE
    )
    total = F.col("monthly_charges") * F.col("tenure") + normal(
        row_id, seed, "total_charges", TOTAL_CHARGES_NOISE
    )
    total_str = F.greatest(total, F.lit(0.0)).cast("decimal(12,2)").cast("string")
    category_exprs = {
        column: weighted_choice(uniform(row_id, seed, column), weights)
        for column, weights in CATEGORY_PROBABILITIES.items()
    }
    return (
        spark.range(num_rows)
        .withColumns(category_exprs)
        .withColumn(
            "customer_id",
            F.concat(F.lit("C"), (row_id + FIRST_CUSTOMER_NUMBER).cast("string")),
        )
        .withColumn(
            "tenure",
            F.floor(uniform(row_id, seed, "tenure") * (MAX_TENURE + 1)).cast("int"),
        )
        .withColumn("monthly_charges", F.round(monthly, 2))
        # As in real exports, customers who were never billed have a blank total.
        .withColumn(
            "total_charges", F.when(F.col("tenure") == 0, " ").otherwise(total_str)
        )
        .withColumn("churn", simulated_churn(row_id, seed))
        .select(*SUBSCRIBER_COLUMNS)
    )
