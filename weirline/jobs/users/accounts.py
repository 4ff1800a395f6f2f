"""Read the user table and load it from a topic using inserts or upserts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weirline.datasets import MESSAGE_ID, MESSAGE_ORDER, USER_ACCOUNTS, USER_MESSAGES
from weirline.jobs.users.messages import decode_users
from weirline.operators.ranking import first_per_key, last_per_key
from weirline.plans.lineage import cached
from weirline.sinks import Sink
from weirline.sinks.console import Console
from weirline.sinks.quarantine import Quarantine, filter_accepted
from weirline.sinks.table import Table, read_table
from weirline.sources.locate import Source
from weirline.storage import get_temp_dir
from weirline.streaming.history import recall
from weirline.streaming.replay import replay
from weirline.streaming.run import Batch, Run

_DETAIL_COLUMNS = ("username", "age", "create_date")
_USER_COLUMNS = ("user_id", *_DETAIL_COLUMNS)
_DUPLICATE_ID_REASON = "id is already in the table"
# Write token for the table's initial load. It sorts before all batch tokens.
_INITIAL_WRITE_TOKEN = "0"


def read_users(spark: SparkSession, *, table: Source, echo: bool = False) -> DataFrame:
    """Read a full user table after validating its columns and types against the user schema."""
    users = table.read(spark, USER_ACCOUNTS)
    if echo:
        Console().write(users)
    return users


def read_user_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all accounts exactly as stored."""
    return read_users(spark, table=Source(USER_ACCOUNTS.path(data_dir)))


def with_null_origin(accounts: DataFrame) -> DataFrame:
    """Add null source message id columns so that existing accounts match the ``users`` schema."""
    return accounts.withColumns({name: F.lit(None).cast("long") for name in MESSAGE_ID})


def resolve_id_owners(decoded: DataFrame, existing_users: DataFrame) -> DataFrame:
    """Return the first valid message per user id, with ``is_new`` and ``owner`` columns.

    ``owner`` identifies the message that inserts or previously inserted the user id. Its fields
    are null for accounts from the initial load.
    """
    valid_messages = filter_accepted(decoded).select(*_USER_COLUMNS, *MESSAGE_ORDER)
    existing_owners = existing_users.select(
        "user_id", F.struct(*MESSAGE_ID).alias("owner")
    )
    candidates = first_per_key(valid_messages, ["user_id"], MESSAGE_ORDER).join(
        existing_owners, "user_id", "left"
    )
    owner = F.coalesce("owner", F.struct(*MESSAGE_ID))
    return candidates.withColumns({"is_new": F.isnull("owner"), "owner": owner})


def get_rejected_users(decoded: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return messages that are invalid or have a duplicate user id, with the rejection reason."""
    rejected = decoded.join(candidates.select("owner.*"), list(MESSAGE_ID), "left_anti")
    return rejected.fillna({"reason": _DUPLICATE_ID_REASON})


def insert_new_users(
    messages: DataFrame,
    target: str,
    run: Run,
    *,
    accounts: Source | None = None,
    also: Sequence[Sink] = (),
) -> StreamingQuery:
    """Insert the first valid message per new user id into ``users`` and quarantine the rest.

    The table is initialized from ``accounts``. Each inserted row stores its source message id to
    distinguish a redelivery from a different message with the same user id. Inserted users are
    also written to the sinks in ``also``, such as a keyed ``sinks.jdbc.JdbcInsert``.
    """
    spark = messages.sparkSession
    schema = f"{USER_ACCOUNTS.schema}, partition_no bigint, msg_offset bigint"
    users_table = Table.create(
        spark, f"{target}/users", schema, bucket=run.by_id("user_id")
    )
    quarantine = Quarantine(spark, target, run.by_time("msg_ts"))
    if accounts and not run.has_begun(spark):
        users_table.write(
            with_null_origin(read_users(spark, table=accounts)), _INITIAL_WRITE_TOKEN
        )

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        decoded = batch.keep(batch_df)
        candidates = batch.keep(
            resolve_id_owners(
                decoded, recall(users_table, batch, filter_accepted(decoded))
            )
        )
        batch.emit(candidates.filter("is_new"), users_table)
        batch.emit(candidates.filter("is_new").select(*_USER_COLUMNS), *also)
        batch.emit(get_rejected_users(decoded, candidates), quarantine)

    return run.each_batch(decode_users(messages), process_batch)


def users_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all new users from the topic and return the resulting user table."""
    job = partial(insert_new_users, accounts=Source(USER_ACCOUNTS.path(data_dir)))
    target = replay(
        spark, data_dir, USER_MESSAGES, job, order=MESSAGE_ORDER, spread=True
    )
    users = read_table(spark, f"{target}/users")
    return users.select(*_USER_COLUMNS, F.isnotnull("msg_offset").alias("inserted"))


def merge_users(messages: DataFrame, accounts: DataFrame, target: str) -> None:
    """Upsert the latest valid message per user id into ``accounts`` and write the ``users`` table.

    Each row's ``outcome`` is inserted, updated or kept. Invalid messages are quarantined.
    """
    spark = messages.sparkSession
    details = F.struct(*_DETAIL_COLUMNS)
    outcome = (
        F.when(F.isnull("stored"), "inserted")
        .when(F.isnull("sent"), "kept")
        .otherwise("updated")
    )
    with cached(decode_users(messages)) as decoded:
        valid_messages = filter_accepted(decoded).select(
            "user_id", details.alias("sent"), *MESSAGE_ORDER
        )
        merged = (
            accounts.select("user_id", details.alias("stored"))
            .join(
                last_per_key(valid_messages, ["user_id"], MESSAGE_ORDER),
                "user_id",
                "full",
            )
            .withColumn("current", F.coalesce("sent", "stored"))
            .select("user_id", "current.*", outcome.alias("outcome"))
        )
        Table.create(spark, f"{target}/users", merged.schema, keys=["user_id"]).replace(
            merged
        )
        Quarantine(spark, target).write(decoded)


def users_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert users from the topic and return the resulting user table."""
    target = get_temp_dir(spark, "merged-users")
    messages = USER_MESSAGES.load(spark, data_dir, spread=True)
    merge_users(messages, USER_ACCOUNTS.load(spark, data_dir), target)
    return read_table(spark, f"{target}/users")
