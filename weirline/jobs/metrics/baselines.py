"""Fit usage baselines per host and metric, and compute anomaly scores for later samples."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import MESSAGE_ID, METRIC_MESSAGES
from weirline.jobs.metrics.decode import SERIES_KEY, usage_samples
from weirline.operators.median import median_bounds
from weirline.plans.lineage import materialize
from weirline.plans.lookup import lookup_join
from weirline.sinks.table import Table, read_table
from weirline.storage import get_temp_dir

TRAINING_CUTOFF = datetime(2024, 5, 18, tzinfo=timezone.utc)
MIN_SAMPLES = 5


def fit_baselines(samples: DataFrame) -> DataFrame:
    """Compute the median and median absolute deviation (MAD) of each series.

    Both use the lower median. Series with fewer than ``MIN_SAMPLES`` samples are skipped.
    """
    medians_df = (
        median_bounds(samples, SERIES_KEY, "used_percent")
        .filter(F.col("size") >= MIN_SAMPLES)
        .select(*SERIES_KEY, F.col("lower").alias("baseline"))
    )
    deviations_df = lookup_join(samples, medians_df, SERIES_KEY).withColumn(
        "distance", F.abs(F.col("used_percent") - F.col("baseline"))
    )
    mad_df = median_bounds(deviations_df, [*SERIES_KEY, "baseline"], "distance")
    return mad_df.select(*SERIES_KEY, "baseline", F.col("lower").alias("spread"))


def score_samples(samples: DataFrame, baselines: DataFrame) -> DataFrame:
    """Score each sample as its signed deviation from the baseline in MADs, or null if undefined."""
    score = F.try_divide(F.col("used_percent") - F.col("baseline"), "spread")
    return lookup_join(samples, baselines, SERIES_KEY, "left").select(
        *MESSAGE_ID,
        *SERIES_KEY,
        "used_percent",
        "baseline",
        "spread",
        score.alias("score")
    )


def score_later_samples(
    messages: DataFrame, *, model_path: str, training_ends: datetime
) -> DataFrame:
    """Fit baselines on samples before ``training_ends``, save them, and score the rest."""
    samples_df = materialize(usage_samples(messages).distinct(), "usage-samples")
    is_training = F.col("msg_ts") < training_ends
    baselines_df = fit_baselines(samples_df.filter(is_training))
    baselines_table = Table.create(
        messages.sparkSession, model_path, baselines_df.schema, keys=SERIES_KEY
    )
    baselines_table.replace(baselines_df)
    return score_samples(samples_df.filter(~is_training), baselines_table.read())


def score_usage(messages: DataFrame, *, model_path: str) -> DataFrame:
    """Score every sample against stored baselines."""
    baselines_df = read_table(messages.sparkSession, model_path)
    return score_samples(usage_samples(messages).distinct(), baselines_df)


def metric_baseline_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return anomaly scores for the samples after the training period."""
    messages = METRIC_MESSAGES.load(spark, data_dir, spread=True)
    model_path = get_temp_dir(spark, "baselines")
    return score_later_samples(
        messages, model_path=model_path, training_ends=TRAINING_CUTOFF
    )
