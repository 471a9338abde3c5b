"""Rule-based churn risk with fixed weights, used as a baseline and to generate labels for synthetic data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.functions.draws import normal, uniform
from holdfast.functions.numbers import finite_or_null, sigmoid

# The sigmoid's midpoint (the score with 50% churn probability), its steepness, and the standard
# deviation of the noise added to a simulated customer's score.
EVEN_ODDS_SCORE = 0.35
STEEPNESS = 5
NOISE = 0.15


def risk_score() -> Column:
    """Sum the weights of the rules a subscriber matches. Missing values never match."""
    # (condition, weight) pairs.
    rules = [
        (F.col("contract") == "Month-to-month", 0.35),
        (F.col("internet_service") == "Fiber optic", 0.15),
        (F.col("payment_method") == "Electronic check", 0.15),
        (F.col("tenure") < 12, 0.25),
        (finite_or_null(F.col("monthly_charges")) > 80, 0.10),
        (F.col("tech_support") == "Yes", -0.15),
        (F.col("online_security") == "Yes", -0.10),
    ]
    return F.round(
        sum(F.when(condition, weight).otherwise(0.0) for condition, weight in rules), 2
    )


def risk_probability(score: Column) -> Column:
    """Convert a risk score to a churn probability."""
    return sigmoid(STEEPNESS * (score - EVEN_ODDS_SCORE))


def simulated_churn(key: Column, seed: int) -> Column:
    """Sample a ``Yes``/``No`` churn label based on the subscriber's risk score plus Gaussian noise."""
    probability = risk_probability(
        risk_score() + normal(key, seed, "risk noise", NOISE)
    )
    return F.when(uniform(key, seed, "churn") < probability, "Yes").otherwise("No")
