"""Write to external stores through a user-supplied client.

Spark may retry a task or a batch, so writers must be idempotent: each row must be stored under a
key derived from the row.
"""

import hashlib
import json
import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from http import HTTPStatus
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

SEARCH_BULK_SIZE = 3000
REFUSED_INDEX = "refused.documents"


def _close(client: Any) -> None:
    client.close()


@dataclass(frozen=True)
class BulkWriter:
    """A sink that sends rows to an external store in bulk requests.

    Each task calls ``open()`` once, ``send(client, bulk)`` per request, then ``close(client)``.
    ``bulk`` is an Arrow table of at most ``bulk_size`` rows. ``writers`` limits the number of
    concurrent writer tasks. If ``key`` is set, rows are partitioned and sorted by it, so a retry
    sends identical requests.
    """

    open: Callable[[], Any]
    send: Callable[[Any, pa.Table], None]
    close: Callable[[Any], None] = _close
    bulk_size: int = 1000
    writers: int | None = None
    key: Sequence[str] = ()

    def __post_init__(self):
        if self.bulk_size < 1:
            raise ValueError("the bulk size must be positive")
        if self.key and not self.writers:
            raise ValueError("bulks are repeatable only with a fixed number of writers")

    def write(self, df: DataFrame, token: str | None = None) -> None:
        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            self.send_all(batches)
            return iter(())

        partitioned_df = df.repartition(self.writers, *self.key) if self.writers else df
        sorted_df = (
            partitioned_df.sortWithinPartitions(*self.key)
            if self.key
            else partitioned_df
        )
        sorted_df.mapInArrow(write_partition, "unused int").write.format("noop").mode(
            "append"
        ).save()

    def send_all(self, batches: Iterator[pa.RecordBatch]) -> None:
        """Send one partition, flushing buffered rows and closing the client even on error."""
        client = self.open()
        buffer: list[pa.RecordBatch] = []

        def flush() -> None:
            if buffer:
                bulk = pa.Table.from_batches(buffer)
                buffer.clear()
                self.send(client, bulk)

        try:
            for batch in batches:
                while batch.num_rows:
                    remaining_capacity = self.bulk_size - sum(
                        chunk.num_rows for chunk in buffer
                    )
                    buffer.append(batch[:remaining_capacity])
                    if batch.num_rows >= remaining_capacity:
                        flush()
                    batch = batch[remaining_capacity:]
        finally:
            try:
                flush()
            finally:
                self.close(client)


def legal_index_name(name: str) -> str:
    """Return a valid index name as is; otherwise sanitize it and add a hash to avoid collisions."""
    if re.fullmatch(r"[a-z0-9][a-z0-9_-]{0,199}", name):
        return name
    sanitized = re.sub(r"[^a-z0-9]+", "_", name.lower()).strip("_")[:100] or "index"
    return f"{sanitized}.{hashlib.sha256(name.encode()).hexdigest()[:16]}"


def search_writer(
    connect: Callable[[], Any], bulk_size: int = SEARCH_BULK_SIZE
) -> BulkWriter:
    """Return a writer for ``index_name, doc_id, body`` rows using an Elasticsearch-style ``bulk``.

    Documents rejected as malformed would fail on every retry, so they go to the dead-letter index
    ``REFUSED_INDEX`` with the reason. Any other error fails the write, which is safe to retry.
    """

    def bulk_index(
        client: Any, documents: list[tuple[str, str, str]]
    ) -> list[tuple[tuple, dict]]:
        operations = []
        for name, doc_id, body in documents:
            # Bulk requests are newline-delimited. In valid JSON, line breaks are just whitespace.
            operations += [
                {"index": {"_index": name, "_id": doc_id}},
                re.sub("[\r\n]", " ", body),
            ]
        response = client.bulk(operations=operations)
        results = (
            (item["index"] for item in response["items"]) if response["errors"] else ()
        )
        return [pair for pair in zip(documents, results) if "error" in pair[1]]

    def send(client: Any, bulk: pa.Table) -> None:
        names, ids, bodies = (
            bulk[name].to_pylist() for name in ("index_name", "doc_id", "body")
        )
        failures = bulk_index(
            client, list(zip(map(legal_index_name, names), ids, bodies))
        )
        dead_letters = []
        for (name, doc_id, body), result in failures:
            if result["status"] != HTTPStatus.BAD_REQUEST:
                raise OSError(
                    f"the search store refused part of a bulk: {result['error']}"
                )
            dead_letter = {
                "index_name": name,
                "body": body,
                "reason": str(result["error"]),
            }
            dead_letters.append((REFUSED_INDEX, doc_id, json.dumps(dead_letter)))
        if dead_letters and bulk_index(client, dead_letters):
            raise OSError(f"the search store refused to write to {REFUSED_INDEX}")

    return BulkWriter(connect, send, bulk_size=bulk_size)


def hash_writer(connect: Callable[[], Any]) -> BulkWriter:
    """Return a writer for ``hash_key, field, field_value`` rows using a Redis-style ``hset``."""

    def send(client: Any, bulk: pa.Table) -> None:
        hashes: dict[str, dict[str, str]] = {}
        for entry in bulk.to_pylist():
            hashes.setdefault(entry["hash_key"], {})[entry["field"]] = entry[
                "field_value"
            ]
        for name, fields in hashes.items():
            client.hset(name, mapping=fields)

    return BulkWriter(connect, send)


def cell_writer(
    connect: Callable[[], Any], table_name: str, families: Sequence[str]
) -> BulkWriter:
    """Create the table if missing and return a cell writer using a HappyBase-style connection."""
    with closing(connect()) as connection:
        if table_name.encode() not in connection.tables():
            connection.create_table(table_name, {family: {} for family in families})

    def send(connection: Any, bulk: pa.Table) -> None:
        with connection.table(table_name).batch() as batch:
            for cell in bulk.to_pylist():
                column = f"{cell['col_family']}:{cell['qualifier']}".encode()
                batch.put(cell["row_key"], {column: cell["cell_value"]})

    return BulkWriter(connect, send)
