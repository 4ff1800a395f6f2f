"""Bot detection based on editing behavior."""

from datetime import datetime, timezone

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import PAGE_EDITS
from weirline.functions.clock import millis_between
from weirline.functions.nulls import all_not_null
from weirline.jobs.edits.measures import byte_change
from weirline.operators.linear_model import LinearModel
from weirline.operators.running import (
    first_of,
    last_of,
    row_count,
    with_running_totals,
    sum_of,
)
from weirline.plans.lineage import materialize
from weirline.storage import get_temp_dir

TRAINING_CUTOFF = datetime(2024, 5, 18, 1, tzinfo=timezone.utc)

FEATURES = (
    "edits_so_far",
    "pause",
    "usual_pause",
    "change",
    "usual_change",
    "summary_length",
)


def extract_edit_features(edits: DataFrame) -> DataFrame:
    """Compute log-scaled ``FEATURES`` using only each edit and its editor's earlier edits."""
    edit_size = F.abs(byte_change().cast("long"))
    # Give each edit with a null editor a unique key so these edits do not share a history.
    keyed_df = edits.select(
        "seq",
        "received_at",
        "is_bot",
        "editor",
        F.when(F.isnull("editor"), F.col("seq")).alias("unnamed"),
        edit_size.alias("size"),
        F.length("summary").alias("summary_length"),
    )
    history_df = with_running_totals(
        keyed_df,
        ["editor", "unnamed"],
        ["seq"],
        count=row_count(),
        total_size=sum_of("size"),
        first_seen=first_of("received_at"),
        last_seen=last_of("received_at").before(),
    )
    edit_count = F.col("count")
    raw_features = (
        edit_count,
        millis_between("last_seen", "received_at"),
        millis_between("first_seen", "received_at") / edit_count,
        F.col("size"),
        F.col("total_size") / edit_count,
        F.col("summary_length"),
    )
    feature_cols = (
        _log_scale(value).alias(name) for name, value in zip(FEATURES, raw_features)
    )
    return history_df.select("seq", "received_at", "is_bot", *feature_cols)


def _log_scale(value: Column) -> Column:
    """Return ``floor(log2(value + 1))``, treating null and negative values as 0."""
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1)).cast("int")


def train_bot_model(features_df: DataFrame) -> LinearModel:
    """Fit a logistic regression on labeled edits. If either class is missing, all edits score 0.5.

    Edits with the same label and features are aggregated into one weighted example, so the cost
    of each iteration does not grow with the input size.
    """
    label = F.col("is_bot").cast("int").alias("label")
    weighted_df = (
        features_df.filter(all_not_null("is_bot")).groupBy(label, *FEATURES).count()
    )
    training_df = materialize(weighted_df, "bot-examples")
    if tuple(training_df.agg(F.min("label"), F.max("label")).first()) != (0, 1):
        return LinearModel(0.0, {})
    estimator = LogisticRegression(weightCol="count", regParam=0.001, tol=0.001)
    return LinearModel.fit(estimator, training_df, FEATURES)


def score_edits(features_df: DataFrame, model: LinearModel) -> DataFrame:
    """Predict the probability that each edit was made by a bot."""
    return features_df.select(
        "seq", "is_bot", (1 / (1 + F.exp(-model.margin()))).alias("bot_score")
    )


def classify_later_edits(
    edits: DataFrame, *, model_path: str, training_ends: datetime
) -> DataFrame:
    """Train on edits received before the cutoff, save the model, and score the remaining edits."""
    spark = edits.sparkSession
    features_df = materialize(extract_edit_features(edits), "edit-features")
    is_training = F.col("received_at") < training_ends
    train_bot_model(features_df.filter(is_training)).save(spark, model_path)
    return score_edits(
        features_df.filter(~is_training), LinearModel.load(spark, model_path)
    )


def classify_edits(edits: DataFrame, *, model_path: str) -> DataFrame:
    """Score every edit with a saved model."""
    return score_edits(
        extract_edit_features(edits), LinearModel.load(edits.sparkSession, model_path)
    )


def bot_edit_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bot scores for the edits received after the training period."""
    model_path = f"{get_temp_dir(spark, 'bot-model')}/model.json"
    edits = PAGE_EDITS.load(spark, data_dir)
    return classify_later_edits(
        edits, model_path=model_path, training_ends=TRAINING_CUTOFF
    )
