"""The two models from a training run, bundled with their fitted preprocessing."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from holdfast.features import FEATURES, Preparation, cast_numeric_columns
from holdfast.models.serving import score_forest, score_logistic
from holdfast.runtime import run_concurrently
from holdfast.sources.schemas import SCHEMAS
from holdfast.sources.workspace import Workspace

LOGISTIC_MODEL = "logistic_model"
FOREST_MODEL = "forest_model"

# Directory for both models and their own copy of the preprocessing state, unaffected by later failed runs.
MODELS = "models"


@dataclass(frozen=True)
class TrainedModels:
    """A logistic regression table and a random forest node table, trained on the 14 features."""

    preparation: Preparation
    logistic: DataFrame
    forest: DataFrame

    def save(self, workspace: Workspace) -> "TrainedModels":
        """Atomically replace the workspace's models and return them reloaded from storage."""
        with workspace.replacing(MODELS) as staged:
            run_concurrently(
                workspace.spark,
                lambda: self.preparation.save(staged),
                lambda: staged.replace(LOGISTIC_MODEL, self.logistic),
                lambda: staged.replace(FOREST_MODEL, self.forest),
            )
        return self.load(workspace)

    @staticmethod
    def are_saved(workspace: Workspace) -> bool:
        """Return whether the workspace has models from a successful training run."""
        return workspace.published(MODELS).has(FOREST_MODEL)

    @classmethod
    def load(cls, workspace: Workspace) -> "TrainedModels":
        """Load the most recently saved models, which may come from another session."""
        saved = workspace.published(MODELS)
        return cls(
            Preparation.load(saved),
            saved.read(LOGISTIC_MODEL, SCHEMAS["saved_logistic"]),
            saved.read(FOREST_MODEL, SCHEMAS["saved_forest"]),
        )

    def score(self, raw: DataFrame, *passthrough_cols: str) -> DataFrame:
        """Score raw subscriber rows with both models.

        Returns ``passthrough_cols``, ``logistic_probability`` and ``forest_probability``.
        No rows are dropped: categories that are missing or were not seen in training are encoded as 0.
        """
        features = self.preparation.apply(cast_numeric_columns(raw)).fillna(
            0, list(FEATURES)
        )
        scores = score_logistic(features, self.logistic).withColumnRenamed(
            "probability", "logistic_probability"
        )
        scores = score_forest(scores, self.forest).withColumnRenamed(
            "probability", "forest_probability"
        )
        return scores.select(
            *passthrough_cols, "logistic_probability", "forest_probability"
        )
