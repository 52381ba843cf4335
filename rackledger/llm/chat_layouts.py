"""Turning records of many layouts into canonical turns, with built-in functions only.

A *path* names a nested field, such as `prompt`, `data.question` or `messages[].role`. A record's *fingerprint* is the
hash of the known paths at which it holds a value. Each fingerprint is matched to a layout once, and the layout's
declarations then convert all records that have it. One table may mix any number of layouts.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    concat_ws,
    exists,
    flatten,
    from_json,
    inline,
    lit,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from rackledger.llm.frames import collection_literal

ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}
_TURNS_SCHEMA = "array<struct<turn: bigint, role: string, text: string>>"


@dataclass(frozen=True)
class TurnSpec:
    """Where a record keeps a turn or, with `each`, one turn in every element of that array.

    The values at the `text` paths are joined by a blank line. The role is fixed, or else read at `role_path`. Inside
    an array, paths start at its element. A turn of a fixed role is left out if all its paths are null.
    """

    text: tuple[str, ...]
    role: str | None = None
    role_path: str | None = None
    each: str | None = None

    @property
    def paths(self) -> set[str]:
        """The full paths that the turn reads."""
        return {
            f"{self.each}[].{path}" if self.each else path
            for path in (*self.text, self.role_path)
            if path
        }


@dataclass(frozen=True)
class Layout:
    """The turns of one kind of record, in order. A record that is a single turn has its number at `turn_path`."""

    name: str
    turns: tuple[TurnSpec, ...]
    turn_path: str | None = None

    @property
    def paths(self) -> set[str]:
        """The full paths that the layout reads."""
        return {
            path
            for turn in self.turns
            for path in (*turn.paths, self.turn_path)
            if path
        }


_SYSTEM_TURN = TurnSpec(("system",), "system")
LAYOUTS = (
    Layout("turn_rows", (TurnSpec(("text",), role_path="role"),), turn_path="turn"),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnSpec(("content",), role_path="role", each="messages")),
    ),
    Layout(
        "from_value",
        (_SYSTEM_TURN, TurnSpec(("value",), role_path="from", each="conversations")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "input"), "user"),
            TurnSpec(("output",), "assistant"),
        ),
    ),
    Layout(
        "context",
        (
            _SYSTEM_TURN,
            TurnSpec(("instruction", "context"), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
    Layout(
        "prompt_completion",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("completion",), "assistant"),
        ),
    ),
    Layout(
        "prompt_response",
        (
            _SYSTEM_TURN,
            TurnSpec(("prompt",), "user"),
            TurnSpec(("response",), "assistant"),
        ),
    ),
    Layout(
        "question_answer",
        (
            _SYSTEM_TURN,
            TurnSpec(("question",), "user"),
            TurnSpec(("answer",), "assistant"),
        ),
    ),
)


def parse_records(lines: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Each row's `conv_id` and the fields of its JSON `record` that `layouts` know. What cannot be read is null."""
    schema = _build_schema_from_paths(
        path.split(".") for layout in layouts for path in layout.paths
    )
    return lines.select("conv_id", from_json("record", schema).alias("record")).select(
        "conv_id", "record.*"
    )


def detect_layouts(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Add each record's `fingerprint` and the name of its `layout`, replacing columns of those names.

    A record gets the layout of which it holds the most paths, the earliest on a tie. If it holds none, its layout is
    null, unless the table has all paths of just one. Only distinct sets of known paths are collected.
    """
    declared = set(_iter_field_paths(records.schema))
    known = sorted({path for layout in layouts for path in layout.paths} & declared)
    held = concat_ws(
        " ", *(when(_has_nested_field(struct("*"), path), path) for path in known)
    )
    complete = [layout.name for layout in layouts if layout.paths <= declared]
    chosen = {}
    for fingerprint, paths in records.select(xxhash64(held), held).distinct().collect():
        if paths:
            chosen[fingerprint] = max(
                layouts, key=lambda layout: len(layout.paths & set(paths.split()))
            ).name
        elif len(complete) == 1:
            chosen[fingerprint] = complete[0]
    layout = try_element_at(
        collection_literal(chosen, "map<string, string>"),
        col("fingerprint").cast("string"),
    )
    return records.withColumn("fingerprint", xxhash64(held)).withColumn(
        "layout", layout
    )


def extract_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """One row per turn of each record: `conv_id`, `turn`, `role` and `text`. There is no shuffle of texts.

    Roles in lists of messages are renamed by `ROLE_NAMES`. Null ids, numbers, roles and texts stay null. Repeated
    records repeat their turns. A record without a layout has no turns; `recognise_layouts` shows which those are.
    Fields that its layout does not name are ignored. No rows give no rows.
    """
    declared = set(_iter_field_paths(records.schema))
    turns = lit(None).cast(_TURNS_SCHEMA)
    for layout in layouts:
        if layout.paths & declared:
            turns = when(
                col("layout") == layout.name, _build_turns_array(layout, declared)
            ).otherwise(turns)
    return detect_layouts(records, layouts).select("conv_id", inline(turns))


def _build_turns_array(layout: Layout, declared: set[str]) -> Column:
    def read(holder: Column, path: str, array: str | None = None) -> Column:
        present = (f"{array}[].{path}" if array else path) in declared
        return (_get_nested_field(holder, path) if present else lit(None)).cast(
            "string"
        )

    def message(holder: Column, turn: TurnSpec) -> Column:
        parts = [read(holder, path, turn.each) for path in turn.text]
        joined = concat_ws("\n\n", *(when(part != "", part) for part in parts))
        text = (
            when(coalesce(*parts).isNotNull(), joined) if len(parts) > 1 else parts[0]
        )
        role = lit(turn.role) if turn.role else read(holder, turn.role_path, turn.each)
        if turn.each:
            role = coalesce(
                try_element_at(
                    collection_literal(ROLE_ALIASES, "map<string, string>"), role
                ),
                role,
            )
        return struct(role.alias("role"), text.alias("text"))

    def messages(turn: TurnSpec) -> Column:
        if turn.each:
            return transform(
                array_compact(_get_nested_field(record, turn.each)),
                lambda element: message(element, turn),
            )
        single = F.array(message(record, turn))
        return (
            F.filter(single, lambda found: found["text"].isNotNull())
            if turn.role
            else single
        )

    def numbered(found: Column, at: Column) -> Column:
        number = read(record, layout.turn_path) if layout.turn_path else at
        return struct(
            number.try_cast("long").alias("turn"),
            found["role"].alias("role"),
            found["text"].alias("text"),
        )

    record = struct(
        *sorted(
            {path.split(".")[0].removesuffix("[]") for path in layout.paths & declared}
        )
    )
    lists = F.array(*(messages(turn) for turn in layout.turns if turn.paths & declared))
    typed = lists.cast("array<array<struct<role: string, text: string>>>")
    return transform(flatten(array_compact(typed)), numbered)


def _get_nested_field(holder: Column, path: str) -> Column:
    return reduce(lambda value, name: value[name], path.split("."), holder)


def _has_nested_field(holder: Column, path: str) -> Column:
    array, inside, rest = path.partition("[].")
    if inside:
        return exists(
            _get_nested_field(holder, array),
            lambda element: _has_nested_field(element, rest),
        )
    return _get_nested_field(holder, path).isNotNull()


def _iter_field_paths(kind: DataType, path: str = "") -> Iterator[str]:
    if isinstance(kind, StructType):
        for field in kind:
            yield from _iter_field_paths(
                field.dataType, f"{path}.{field.name}" if path else field.name
            )
    elif isinstance(kind, ArrayType):
        yield from _iter_field_paths(kind.elementType, f"{path}[]")
    elif not isinstance(kind, MapType):
        yield path


def _build_schema_from_paths(paths: Iterable[list[str]]) -> DataType:
    fields = []
    for name, members in groupby(
        sorted(filter(None, paths)), key=lambda steps: steps[0]
    ):
        kind = _build_schema_from_paths(steps[1:] for steps in members)
        fields.append(
            StructField(
                name.removesuffix("[]"),
                ArrayType(kind) if name.endswith("[]") else kind,
            )
        )
    return StructType(fields) if fields else StringType()
