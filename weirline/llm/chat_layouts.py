"""Normalize prompt, instruction and message records of any declared layout into turns.

A record's fingerprint is a hash of its nested field paths. It selects one of the ``LAYOUTS``, which
map fields to roles and texts, so supporting a new layout only requires a new entry.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weirline.functions.evaluation import let, once

_TURNS_TYPE = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Fields:
    """Maps the fields at ``paths``, joined by blank lines, to one turn with a fixed role."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def turns(self, record: Column) -> Column:
        texts = F.array(*(_text_at(record, path) for path in self.paths))
        turns = F.array(
            _make_turn(F.lit(self.role), F.concat_ws("\n\n", F.array_remove(texts, "")))
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "")
            if self.skip_if_empty
            else turns
        )


@dataclass(frozen=True)
class Messages:
    """Maps each message in the array at ``within`` (or the record itself, if unset) to a turn."""

    role_field: str
    text_field: str
    within: str | None = None
    roles: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        prefix = f"{self.within}[]." if self.within else ""
        return prefix + self.role_field, prefix + self.text_field

    def turns(self, record: Column) -> Column:
        def parse_message(message: Column) -> Column:
            role = _text_at(message, self.role_field)
            normalized_role = F.coalesce(_look_up(self.roles, role), role)
            return _make_turn(normalized_role, _text_at(message, self.text_field))

        if not self.within:
            return F.array(parse_message(record))
        return F.transform(
            F.try_variant_get(record, f"$.{self.within}", "array<variant>"),
            parse_message,
        )


@dataclass(frozen=True)
class Layout:
    """A record schema: the ordered parts that produce its turns, and which paths are optional."""

    name: str
    parts: tuple[Fields | Messages, ...]
    optional: tuple[str, ...] = ()

    @property
    def required(self) -> list[str]:
        return [
            path
            for part in self.parts
            for path in part.paths
            if path not in self.optional
        ]

    def fingerprints(self) -> Iterator[str]:
        """Yield the fingerprint of the required paths plus each subset of the optional paths."""
        for count in range(len(self.optional) + 1):
            for optional_paths in combinations(self.optional, count):
                serialized_paths = "\n".join(sorted({*self.required, *optional_paths}))
                yield hashlib.sha256(serialized_paths.encode()).hexdigest()


_SYSTEM_TURN = Fields("system", ("system",), skip_if_empty=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Fields("user", prompt_paths),
        Fields("assistant", (response_path,)),
    )
    return Layout(name, parts, ("system", *prompt_paths[1:]))


LAYOUTS = (
    Layout(
        "messages", (_SYSTEM_TURN, Messages("role", "content", "messages")), ("system",)
    ),
    Layout(
        "dialog",
        (_SYSTEM_TURN, Messages("from", "value", "conversations", _ROLE_ALIASES)),
        ("system",),
    ),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("question_answer", ("question",), "answer"),
    _prompt_response_layout("request_log", ("request.prompt",), "response.text"),
    Layout("turn", (Messages("role", "text"),)),
)


def canonical_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each row's ``record`` into ``turns``, keeping its ``conv_id`` and ``position``.

    A record is a JSON string, a variant or a struct. Its ``paths``, down to the maximum depth used
    by any layout, are hashed into the ``fingerprint`` that selects the ``layout``. A record with
    extra fields falls back to the first layout whose required fields are all non-null, then to the
    first whose required fields are all present. Null roles and texts become empty strings, and
    multipart text is concatenated. Null, malformed or unmatched records have no layout or turns.
    """
    paths = [path for layout in layouts for part in layout.parts for path in part.paths]
    depth = 1 + max(path.count(".") for path in paths)
    layout_by_fingerprint = {
        digest: layout.name
        for layout in layouts[::-1]
        for digest in layout.fingerprints()
    }
    record = F.col("record")

    def match_first_layout(record_paths: Column) -> Column:
        matches = (
            F.when(
                F.size(F.array_except(F.lit(layout.required), record_paths)) == 0,
                layout.name,
            )
            for layout in layouts
        )
        return F.coalesce(*matches)

    matched_layout = F.coalesce(
        _look_up(layout_by_fingerprint, F.col("fingerprint")),
        let(_field_paths(record, depth, with_nulls=False), match_first_layout),
        match_first_layout(F.col("paths")),
    )
    turn_exprs = (
        F.when(
            F.col("layout") == layout.name,
            F.concat(*(p.turns(record) for p in layout.parts)),
        )
        for layout in layouts
    )
    return (
        records.select(
            "conv_id", "position", once(_as_variant(records)).alias("record")
        )
        .withColumn(
            "paths", once(F.sort_array(_field_paths(record, depth, with_nulls=True)))
        )
        .withColumn("fingerprint", F.sha2(F.concat_ws("\n", "paths"), 256))
        .withColumn("layout", once(matched_layout))
        .withColumn("turns", F.coalesce(*turn_exprs, F.array().cast(_TURNS_TYPE)))
        .drop("record")
    )


def layout_census(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Count records per fingerprint and layout, to show which schemas have no layout yet."""
    return (
        canonical_turns(records, layouts)
        .groupBy("fingerprint", "paths", "layout")
        .count()
    )


def _as_variant(records: DataFrame) -> Column:
    [(_, dtype)] = records.select("record").dtypes
    convert = {"string": F.try_parse_json, "variant": F.col}.get(
        dtype, F.to_variant_object
    )
    return convert("record")


def _field_paths(node: Column, depth: int, with_nulls: bool) -> Column:
    """The distinct paths to a value's leaves, such as ``messages[].role``."""

    def get_entry_paths(entry: Column) -> Column:
        name, value = entry["key"], entry["value"]
        if depth == 1:
            return F.array(name)
        items = F.try_variant_get(value, "$", "array<variant>")
        children = F.coalesce(items, F.array(value))
        child_paths = F.transform(
            children, lambda child: _field_paths(child, depth - 1, with_nulls)
        )
        separator = F.when(items.isNull(), ".").otherwise("[].")
        paths = F.transform(
            F.array_distinct(F.flatten(child_paths)),
            lambda p: F.concat(name, separator, p),
        )
        return let(
            paths, lambda arr: F.when(F.size(arr) > 0, arr).otherwise(F.array(name))
        )

    entries = F.map_entries(F.try_variant_get(node, "$", "map<string, variant>"))
    if not with_nulls:
        entries = F.filter(entries, lambda entry: ~F.is_variant_null(entry["value"]))
    return F.coalesce(
        F.array_distinct(F.flatten(F.transform(entries, get_entry_paths))), F.array()
    )


def _text_at(node: Column, path: str) -> Column:
    parts = F.try_variant_get(node, f"$.{path}", "array<struct<text: string>>")
    plain_text = F.try_variant_get(node, f"$.{path}", "string")
    return F.coalesce(F.array_join(parts["text"], ""), plain_text, F.lit(""))


def _make_turn(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _look_up(mapping: Mapping[str, str], key: Column) -> Column:
    lookup_map = F.create_map(*map(F.lit, chain.from_iterable(mapping.items())))
    return F.try_element_at(lookup_map.cast("map<string, string>"), key)
