"""Dry run of the load jobs that reports which messages they would reject, and why."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weirline.datasets import (
    MESSAGE_ORDER,
    METRIC_MESSAGES,
    PRODUCT_MESSAGES,
    USER_ACCOUNTS,
    USER_MESSAGES,
)
from weirline.functions.nulls import all_not_null
from weirline.jobs.metrics.indexing import validate_metrics
from weirline.jobs.products.prices import validate_prices
from weirline.jobs.users.accounts import (
    resolve_id_owners,
    get_rejected_users,
    with_null_origin,
)
from weirline.jobs.users.messages import decode_users
from weirline.operators.routing import union_all
from weirline.plans.lineage import materialize


def tally_rejections(
    metrics: DataFrame, products: DataFrame, users: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count the messages that the index, price and user loads would reject, by reason.

    The partition and timestamps help identify the faulty producer and when the problem began.
    """
    decoded = materialize(decode_users(users).drop("msg_value"), "decoded-users")
    results_by_job = {
        "metrics": validate_metrics(metrics),
        "prices": validate_prices(products),
        "users": get_rejected_users(
            decoded, resolve_id_owners(decoded, with_null_origin(accounts))
        ),
    }
    labeled_results = (
        results.select(F.lit(job).alias("job"), *MESSAGE_ORDER, "reason")
        for job, results in results_by_job.items()
    )
    return (
        union_all(*labeled_results)
        .filter(all_not_null("reason"))
        .distinct()
        .groupBy("job", "partition_no", "reason")
        .agg(
            F.count("*").alias("messages"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
    )


def rejections_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rejected message counts for all three topics, by partition and reason."""
    topics = (METRIC_MESSAGES, PRODUCT_MESSAGES, USER_MESSAGES)
    topic_dfs = (topic.load(spark, data_dir, spread=True) for topic in topics)
    return tally_rejections(*topic_dfs, USER_ACCOUNTS.load(spark, data_dir))
