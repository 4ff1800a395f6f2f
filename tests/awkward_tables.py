"""Small test tables covering the edge cases that their schemas allow.

One hot key holds a third of each table. Timestamps include ties, pre-1970 values and window
boundaries, numbers reach their type limits, and files are unsorted. All names, texts and malformed
messages are synthetic.
"""

import json
from datetime import date, datetime, timedelta, timezone
from itertools import accumulate
from pathlib import Path
from random import Random

import pyarrow as pa
from pyarrow import parquet

from weirline.datasets import DATASETS

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MIDNIGHT = datetime(2024, 5, 18, tzinfo=timezone.utc)
INT_LIMITS = (-(2**31), 2**31 - 1)

EDGE_CASE_TEXTS = [
    "",
    " ",
    "--",
    ",a,,b--",
    "A  b ",
    " a\tb\vc\fd\r",
    "two\nlines\r\nor\rmore\n",
    "\ufeffmarked",
    "Café_x café",
    "cafe\u0301 ＣＡＦＥ\u00a0Straße",
    "İstanbul \u212a 東京 🌵",
    '"quoted", \\N \\ "" \\"',
    '"',
    '""',
    "#null",
    "null",
    "nul\x00byte\x1f",
    "a/b=c%20",
    "_ _",
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b" ",
    b"plain words",
    b"null",
    b"true",
    b"-1.5e3",
    b'"text"',
    b"[1,2]",
    b"{}",
    b'{"id":1,"name":"cpu","price":2',
    b'{"id":1,"name":"cpu","price":2} x',
    b'{"id":1,"name":"cpu","price":2}]',
    b'{"id":1,"name":"cpu","price":2},{}',
    b"{'id':1,'name':'cpu','price':2}",
    b'{"id":01,"name":"cpu","price":2}',
    b'{"id":1,"name":"\xffcpu","price":2}',
    b"\x01\xf0\x9f\x8c\xed\xa0\x80",
]
EXTREME_NUMBERS = [2**31, 2**63 - 1, 2**63, -(2**63), -1]
INVALID_VALUES = [None, "7", "", 7.0, 1e21, True, [7], {"n": 7}, *EXTREME_NUMBERS]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def build_arrow_table(schema_ddl: str, rows: list[tuple]) -> pa.Table:
    columns = (column.split() for column in schema_ddl.split(", "))
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in columns)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_edge_case_tables(output_dir: Path, size: int = 600, seed: int = 7) -> str:
    generator = _EdgeCaseGenerator(seed, size)
    for dataset in DATASETS:
        rows = getattr(generator, dataset.name)()
        generator.shuffle(rows)
        parquet.write_table(
            build_arrow_table(dataset.schema, rows), dataset.path(str(output_dir))
        )
    return str(output_dir)


def write_empty_tables(output_dir: Path) -> str:
    for dataset in DATASETS:
        parquet.write_table(
            build_arrow_table(dataset.schema, []), dataset.path(str(output_dir))
        )
    return str(output_dir)


class _EdgeCaseGenerator(Random):
    def __init__(self, seed: int, size: int):
        super().__init__(seed)
        self.size = size

    def numbers(self, count: int) -> list[int]:
        gaps = (self.choice([1, 1, 7, 10**12]) for _ in range(count))
        return [number - 10**13 for number in accumulate(gaps)]

    def mostly(self, default, *edge_cases):
        return self.choice(edge_cases) if self.random() < 0.12 else default

    def skewed(self, hot_value, other):
        return hot_value if self.random() < 0.4 else other

    def moment(self, index: int) -> datetime:
        """Return a timestamp clustered around 00:00 or 01:00, roughly increasing with ``index``."""
        hour, progress = divmod(2 * index / self.size, 1)
        seconds = 3600 * hour + int(800 * progress) - 400 + self.choice([0, 0, -5, 5])
        microseconds = self.choice([0, 0, 0, 1, -1, 1500])
        return MIDNIGHT + timedelta(seconds=seconds, microseconds=microseconds)

    def event_time(self, index: int) -> datetime | None:
        if index < 3:
            return EPOCH - timedelta(seconds=50 - 20 * index, microseconds=1)
        delayed_ts = self.moment(index) - timedelta(
            seconds=self.choice([0, 0, 0, 10, 70, 200, 2400])
        )
        return (
            self.skewed(self.mostly(MIDNIGHT, None, EPOCH), delayed_ts)
            if index % 2
            else delayed_ts
        )

    def page_edits(self) -> list[tuple]:
        return [
            (
                seq,
                self.mostly(self.skewed(1, self.randrange(self.size)), None),
                self.event_time(index),
                self.moment(index),
                self.mostly(
                    self.skewed("Busy", f"e{self.randrange(self.size // 6)}"),
                    None,
                    *EDGE_CASE_TEXTS,
                ),
                self.skewed("#a", self.choice(["#a", "#A", ""])),
                self.mostly(
                    self.skewed(
                        "Hot_page", self.choice([*EDGE_CASE_TEXTS, "hot  PAGE"])
                    ),
                    None,
                ),
                self.mostly(self.randint(-6, 6) * 100, None, *INT_LIMITS),
                self.choice([True, False, False, False, None]),
                self.choice([None, *EDGE_CASE_TEXTS]),
            )
            for index, seq in enumerate(self.numbers(self.size))
        ]

    def traffic_counts(self) -> list[tuple]:
        return [
            (
                seq,
                self.mostly(self.skewed(1, self.randint(-2, 9)), None),
                self.skewed(1, self.randrange(3)),
                self.event_time(index),
                self.moment(index),
                self.mostly(
                    self.choice([index % 40, self.randrange(30)]),
                    None,
                    -1,
                    65535,
                    *INT_LIMITS,
                ),
            )
            for index, seq in enumerate(self.numbers(self.size))
        ]

    def sensor_limits(self) -> list[tuple]:
        return [
            (
                seq,
                self.skewed(1, self.randrange(14)),
                self.mostly(self.moment(self.randrange(self.size)), MIDNIGHT, EPOCH),
                self.mostly(self.randrange(20), None),
            )
            for seq in self.numbers(self.size // 15)
        ]

    def text_lines(self) -> list[tuple]:
        hot_line = "the THE, the end"
        return [
            (
                line_number,
                self.moment(index),
                self.skewed(hot_line, self.choice([None, *EDGE_CASE_TEXTS])),
            )
            for index, line_number in enumerate(self.numbers(self.size))
        ]

    def employee_updates(self) -> list[tuple]:
        return [
            (
                seq,
                self.randrange(50),
                self.mostly(self.skewed(1, self.choice([-70, -1, 0, 2, 63])), None),
                self.mostly(self.choice([35_000, 34_999, -3, 0]), None, *INT_LIMITS),
            )
            for seq in self.numbers(self.size)
        ]

    def message(self, **fields) -> bytes | None:
        payload = {
            name: self.mostly(value, *INVALID_VALUES)
            for name, value in fields.items()
            if self.random() > 0.04
        }
        text = json.dumps(
            payload, indent=self.choice([None, 1]), ensure_ascii=self.random() < 0.5
        )
        return self.mostly(
            self.mostly(text, f"\n {text}\t").encode(), *MALFORMED_PAYLOADS
        )

    def topic(self, name: str, make_payload) -> list[tuple]:
        rows = [
            (
                offset,
                self.skewed(0, self.randrange(4)),
                name,
                self.mostly(self.moment(index), MIDNIGHT),
                self.mostly(None, b'{"host": 1}', *MALFORMED_PAYLOADS),
                make_payload(index),
            )
            for index, offset in enumerate(self.numbers(self.size))
        ]
        return rows + rows[::9] + rows[5:6] * (self.size // 2)

    def metric_messages(self) -> list[tuple]:
        def make_payload(index: int) -> bytes | None:
            percent = self.choice(
                [90, 80.0, 79.9, 95.5, 85, 85, 88, self.randrange(100)]
            )
            fields = {"used_percent": self.mostly(percent, "91", None, False)}
            fields[self.choice(["load", "Load", "a b", ""])] = self.choice(
                INVALID_VALUES[:8]
            )
            host = self.skewed("h", self.choice(["h", "H", "", None, 7]))
            return self.message(
                name=self.mostly(
                    self.choice(["cpu", "cpu", "disk"]), *EDGE_CASE_TEXTS, "n" * 300
                ),
                timestamp=int(self.moment(index).timestamp() * 1000),
                tags={"host_ip": host, "cluster": self.choice(["north", "", None, 1])},
                fields=fields,
            )

        return self.topic("metric", make_payload)

    def product_messages(self) -> list[tuple]:
        def make_payload(index: int) -> bytes | None:
            return self.message(
                id=self.skewed(1, self.randrange(30)),
                price=self.mostly(index // 150, -30, 2**40),
                status=self.randint(-3, 2),
                tags=self.choices(
                    ["a", "a", "end", "", None, 7, ["a"]], k=self.randrange(4)
                ),
                **{
                    name: self.randrange(3)
                    for name in ("categoryId", "shopId", "brandId", "type")
                },
                **{
                    name: self.choice(EDGE_CASE_TEXTS)
                    for name in ("code", "name", "shopName", "imageUrl")
                },
            )

        return self.topic("product", make_payload)

    def user_messages(self) -> list[tuple]:
        def make_payload(_: int) -> bytes | None:
            boundary_millis = [
                -1,
                -62_135_596_800_000,
                -62_135_596_800_001,
                253_402_300_799_999,
            ]
            return self.message(
                id=self.skewed(10**6, self.randrange(self.size)),
                username=self.choice([*EDGE_CASE_TEXTS, "🌵" * 100, "n" * 101]),
                age=self.mostly(30, *INT_LIMITS),
                createDate=self.choice([1_578_734_445_368, None, *boundary_millis]),
            )

        return self.topic("user", make_payload)

    def offset_commits(self) -> list[tuple]:
        offsets = self.numbers(self.size)
        return [
            (
                seq,
                self.choice(
                    ["metric-group", "metric-group", "Metric-group", "audit-group"]
                ),
                self.choice(["metric", "metric", "product", "user", "other"]),
                self.choice([0, 1, 2, 9]),
                self.mostly(self.choice(offsets), offsets[0]),
                self.moment(index),
            )
            for index, seq in enumerate(self.numbers(self.size // 6))
        ]

    def user_accounts(self) -> list[tuple]:
        dates = [None, date.min, date(1582, 10, 10), date(1969, 12, 31), date.max]
        return [
            (
                self.mostly(2 * index, 2**62 + index),
                self.skewed("same", self.choice([*EDGE_CASE_TEXTS, f"u{index}"])),
                self.mostly(index, *INT_LIMITS),
                self.choice(dates),
            )
            for index in range(self.size // 4)
        ]

    def wide_cells(self) -> list[tuple]:
        millis = [
            0,
            -1,
            1_578_734_445_368,
            253_402_300_800_000,
            -(2**63),
            *range(5, 25),
        ]
        timestamp_keys = [number.to_bytes(8, signed=True) for number in millis] + [
            b"\x01"
        ]
        text_keys = [text.encode() for text in EDGE_CASE_TEXTS] + [b"\xff", b"u3"]
        values = [
            b"",
            b"wide_cells",
            b"wide_cells \xe2\x82",
            b"wideXcells",
            b"Wide_cells",
            b"\xfe",
        ]
        readings = [
            b"-0.50",
            b"12",
            b"12\n",
            b"1.",
            b"1e3",
            b" 1",
            "١".encode(),
            b"\xff",
        ]

        def make_cell(seq: int) -> tuple:
            if self.random() < 0.3:
                return (
                    seq,
                    self.choice(timestamp_keys),
                    "feed",
                    "reading",
                    self.choice(readings),
                )
            column = self.choice(["info", "info", "stats"]), self.choice(
                ["bar", "bar", "Bar", ""]
            )
            return (
                seq,
                self.skewed(b"same", self.choice(text_keys)),
                *column,
                self.choice(values),
            )

        rows = [make_cell(seq) for seq in self.numbers(self.size)]
        return rows + rows[::9]

    def alert_rules(self) -> list[tuple]:
        return [
            (
                rule_id,
                self.choice(["cpu", "disk", "other"]),
                self.choice(["used_percent", "used_percent", "load"]),
                self.choice([EPOCH, MIDNIGHT, self.moment(self.randrange(self.size))]),
                self.choice([None, float("nan"), 85.0, 85.0, 6.5, 1.0]),
                self.choice([None, "warning"]),
            )
            for rule_id in self.numbers(self.size // 15)
        ]
