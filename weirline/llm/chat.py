"""Formatting conversations as training text with a loss mask, and reading them back.

Records are mapped to turns and escaped where they lie. One shuffle then brings each conversation's
turns together. Only built-in functions are used.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weirline.functions.evaluation import let, once
from weirline.llm.chat_layouts import LAYOUTS, Layout, canonical_turns


@dataclass(frozen=True)
class Template:
    """A turn is written as ``start``, role, ``body``, text and ``end``.

    Inside roles and texts, a backslash is doubled, and one is put after the first character of each
    marker and each ``reserved`` string. No text can thus forge a turn or spell a control token.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")

    def __post_init__(self) -> None:
        markers = (self.start, self.body, self.end)
        if any(
            len(control) < 2 or "\\" in control
            for control in (*markers, *self.reserved)
        ):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        tails = [marker[at:] for marker in markers for at in range(len(marker))]
        if (
            sum(
                m.startswith(tail) or tail.startswith(m)
                for m in markers
                for tail in tails
            )
            > 3
        ):
            raise ValueError("markers must not overlap themselves or each other")

    def escape(self, text: Column) -> Column:
        controls = (self.start, self.body, self.end, *self.reserved)
        heads = "".join(sorted({re.escape(control[0]) for control in controls}))
        rests = (f"(?<={re.escape(c[0])})(?={re.escape(c[1:])})" for c in controls)
        return F.regexp_replace(
            text, rf"[\\{heads}](?:(?<=\\)|{'|'.join(rests)})", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def read_turns(self, formatted: Column) -> Column:
        """The roles and texts from which ``formatted`` was made."""

        def turn(written: Column) -> Column:
            halves = F.split(
                F.substring_index(written, self.end, 1), re.escape(self.body)
            )
            role = self.unescape(halves[0])
            text = self.unescape(halves[1])
            return F.struct(role.alias("role"), text.alias("text"))

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.start)), ""), turn
        )

    def read_masked(self, formatted: Column, spans: Column) -> Column:
        """The unescaped text under the loss mask."""

        def parts_of(data: Column) -> Column:
            def part(span: Column) -> Column:
                return F.substring(data, span["start"] + 1, span["end"] - span["start"])

            return F.transform(spans, part).cast("array<string>")

        return self.unescape(F.concat_ws("", let(formatted.cast("binary"), parts_of)))


TEMPLATE = Template()


def turns_to_records(conversations: DataFrame) -> DataFrame:
    """A table with a row per ``conv_id`` and ``turn`` as records for ``format_conversations``."""
    record = F.struct("role", "text").alias("record")
    return conversations.select("conv_id", F.col("turn").alias("position"), record)


def format_conversations(
    records: DataFrame,
    template: Template = TEMPLATE,
    layouts: Sequence[Layout] = LAYOUTS,
    trained_role: str = "assistant",
    positions_per_part: int | None = None,
) -> DataFrame:
    """``conv_id``, ``part``, the formatted ``text``, its ``loss_spans`` and ``n_unread`` records.

    The input has a ``record`` of any of the ``layouts`` per ``conv_id`` and ``position``. Each turn
    of the trained role gives a span over its text alone, in UTF-8 bytes from 0, end excluded.

    A conversation is one row, so it must fit in one. Where it may not, ``positions_per_part`` cuts
    it into parts that are formatted in separate tasks and whose texts, in order, give the whole.

    Turns follow their position, nulls last; ties go by place in the record, role and text. Repeated
    rows are repeated turns, and a null id names a conversation like any other. A record without a
    layout adds no turn and is counted as unread.
    """
    position = F.col("position")
    part = (
        F.floor(position / positions_per_part)
        if positions_per_part
        else F.lit(0).cast("long")
    )
    role = F.col("turn.role")
    content = F.col("content")
    turns = canonical_turns(records, layouts).select(
        "conv_id",
        "position",
        "layout",
        F.posexplode_outer("turns").alias("place", "turn"),
    )
    pieces = turns.select(
        "conv_id",
        part.alias("part"),
        F.struct(position.isNull(), position, "place", role).alias("order"),
        F.isnull("layout").alias("unread"),
        (role == trained_role).alias("trained"),
        F.concat(
            F.lit(template.start), template.escape(role), F.lit(template.body)
        ).alias("head"),
        template.escape(F.col("turn.text")).alias("content"),
    )

    written = F.concat("head", content, F.lit(template.end))
    so_far = Window.partitionBy("conv_id", "part").orderBy("order", "content")
    reached = F.sum(F.octet_length(written)).over(
        so_far.rowsBetween(Window.unboundedPreceding, 0)
    )
    end = F.col("reached") - len(template.end.encode())
    span = F.struct((end - F.octet_length(content)).alias("start"), end.alias("end"))
    in_order = F.sort_array(
        F.collect_list(F.struct("reached", written.alias("written")))
    )
    return (
        pieces.withColumn("reached", reached)
        .groupBy("conv_id", "part")
        .agg(
            F.concat_ws("", in_order["written"]).alias("text"),
            F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias(
                "loss_spans"
            ),
            F.count_if("unread").alias("n_unread"),
        )
    )


def audit(formatted: DataFrame, template: Template = TEMPLATE) -> DataFrame:
    """Counts and digests of the turns and the masked text, read back from the formatted rows."""
    turns = template.read_turns(F.col("text"))
    masked = template.read_masked(F.col("text"), F.col("loss_spans"))
    newline = F.lit("\n")
    listing = F.transform(
        "turns", lambda t: F.concat(t["role"], newline, t["text"], newline)
    )
    read = formatted.withColumn("turns", once(turns)).withColumn("masked", once(masked))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.concat_ws("", listing), 256).alias("turns_sha256"),
        F.length("masked").cast("long").alias("loss_chars"),
        F.sha2("masked", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )
