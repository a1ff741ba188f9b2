"""Distributed logistic regression on named feature columns, using MLlib."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.operators.frames import safe_divide
from tillbook.runtime import stage
from tillbook.storage import paths
from tillbook.storage.scratch import ScratchSpace
from tillbook.storage.warehouse import Warehouse

REGULARIZATION = 0.003
# Histogram bin width for ROC AUC. Probabilities in the same bin are treated as ties.
SCORE_RESOLUTION = 1e-5

_PRIOR_WEIGHT = 0.01
_COMPLETION_MARKER = "_complete"


def with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    """Add a double column for each named SQL expression, filling nulls with 0."""
    feature_exprs = (
        f"coalesce(double({sql}), 0) AS {name}" for name, sql in features.items()
    )
    return df.selectExpr("*", *feature_exprs)


@dataclass(frozen=True)
class Classifier:
    """A trained binary classifier that predicts the probability of the positive class."""

    model: PipelineModel

    @classmethod
    def train(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        label_column: str,
        weight: str | None = None,
    ) -> Classifier:
        """Fit a model predicting the 0/1 `label_column` from `features` added by `with_features`.

        One low-weight synthetic row per class is added, so training succeeds even when the data
        contains only one class.
        """
        observed_df = train_df.selectExpr(
            f"double({label_column}) AS label",
            f"double({weight or 1}) AS weight",
            *features,
        )
        prior_df = train_df.sparkSession.range(0, 2, numPartitions=1).selectExpr(
            "double(id)", f"{_PRIOR_WEIGHT}D", *("0D" for _ in features)
        )
        stages = [
            VectorAssembler(inputCols=list(features), outputCol="features"),
            LogisticRegression(weightCol="weight", regParam=REGULARIZATION, tol=1e-4),
        ]
        with ScratchSpace(train_df.sparkSession, "training") as scratch, stage(
            "train", observed_df
        ):
            return cls(
                Pipeline(stages=stages).fit(scratch.keep(observed_df.union(prior_df)))
            )

    @classmethod
    def load(cls, warehouse: Warehouse, name: str) -> Classifier:
        """Load the model saved as `name`."""
        return cls(
            PipelineModel.read().session(warehouse.spark).load(_folder(warehouse, name))
        )

    @classmethod
    def load_or_train(
        cls, warehouse: Warehouse, name: str, train_fn: Callable[[], Classifier]
    ) -> Classifier:
        """Load the model saved as `name`, or train and save one if it doesn't exist."""
        if cls.is_saved(warehouse, name):
            return cls.load(warehouse, name)
        model = train_fn()
        model.save(warehouse, name)
        return model

    @staticmethod
    def is_saved(warehouse: Warehouse, name: str) -> bool:
        """Return whether the model `name` was fully saved, based on its completion marker."""
        return paths.exists(
            warehouse.spark, paths.join(_folder(warehouse, name), _COMPLETION_MARKER)
        )

    def save(self, warehouse: Warehouse, name: str) -> None:
        """Save the model in MLlib format, overwriting any existing model called `name`."""
        self.model.write().overwrite().save(_folder(warehouse, name))
        paths.make_folder(
            warehouse.spark, paths.join(_folder(warehouse, name), _COMPLETION_MARKER)
        )

    @property
    def coefficients(self) -> dict[str, float]:
        """The change in log-odds per unit of each feature, keyed by feature name."""
        assembler, regression = self.model.stages
        return dict(
            zip(assembler.getInputCols(), regression.coefficients.toArray().tolist())
        )

    @property
    def baseline(self) -> float:
        """The predicted probability when every feature is 0."""
        return 1 / (1 + math.exp(-self.model.stages[-1].intercept))

    def score(self, df: DataFrame, output_column: str) -> DataFrame:
        """Add the predicted probability to a batch or streaming DataFrame as `output_column`."""
        probability = vector_to_array(F.col("probability"))[1]
        return self.model.transform(df).select(
            *df.columns, probability.alias(output_column)
        )


def quality(
    scored_df: DataFrame,
    label_column: str,
    probability_column: str,
    *group_columns: str,
) -> DataFrame:
    """Compute ranking and calibration metrics for a 0/1 label, overall or by `group_columns`.

    ROC AUC is computed from a fixed-size histogram to avoid sorting all rows.
    """
    label = F.col(label_column)
    predicted = F.col(probability_column)
    histogram_df = scored_df.groupBy(
        *group_columns, F.floor(predicted / SCORE_RESOLUTION).alias("bin")
    ).agg(
        F.sum(label).alias("positives"),
        F.sum(1 - label).alias("negatives"),
        F.sum(predicted).alias("expected"),
        F.sum((predicted - label) ** 2).alias("squared_error"),
    )
    cumulative_window = Window.partitionBy(*group_columns).orderBy("bin")
    negatives_below = (
        F.sum("negatives").over(cumulative_window) - F.col("negatives") / 2
    )
    histogram_df = histogram_df.withColumn(
        "ordered_pairs", F.col("positives") * negatives_below
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    num_examples = positives + negatives
    return histogram_df.groupBy(*group_columns).agg(
        F.coalesce(num_examples, F.lit(0)).alias("examples"),
        safe_divide(positives, num_examples).alias("observed_rate"),
        safe_divide(F.sum("expected"), num_examples).alias("mean_probability"),
        safe_divide(F.sum("ordered_pairs"), positives.cast("double") * negatives).alias(
            "roc_auc"
        ),
        safe_divide(F.sum("squared_error"), num_examples).alias("brier_score"),
    )


def _folder(warehouse: Warehouse, name: str) -> str:
    return warehouse.path("models", name)
