"""Linear models that are fitted with Spark ML and applied as a plain column expression."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml import Predictor
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.storage import Location


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Predictor, train_df: DataFrame, features: Sequence[str]
    ) -> "LinearModel":
        """Fit a linear or logistic regression whose label column is already set."""
        assembler = VectorAssembler(
            inputCols=list(features), outputCol=estimator.getFeaturesCol()
        )
        model = estimator.fit(assembler.transform(train_df))
        return cls(
            model.intercept, dict(zip(features, model.coefficients.toArray().tolist()))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(**json.loads(Location(spark, path).read_text()))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new JSON file."""
        Location(spark, path).publish_text(json.dumps(asdict(self), indent=2))

    def margin(self) -> Column:
        """Return the intercept plus the weighted sum of the features."""
        terms = (F.col(feature) * weight for feature, weight in self.weights.items())
        return sum(terms, F.lit(self.intercept))
