"""Rendering canonical turns as training text with a loss mask, and reading it back, with built-in functions only."""

import re
from dataclasses import astuple, dataclass
from itertools import permutations, product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    replace,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    when,
)

from rackledger.llm.frames import evaluate_once
from rackledger.operators.relational import union_by_name

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Writes a turn as `start`, its role, `body`, its text and `end`.

    Inside roles and texts, the backslash and these three markers are written as a backslash and the digit 0, 1, 2
    or 3. So no text can hold a marker, let alone forge a turn, and every text can be restored.
    """

    start: str = "<turn>"
    body: str = "<text>"
    end: str = "</turn>"

    def __post_init__(self):
        markers = astuple(self)
        nested = any(inner in outer for inner, outer in permutations(markers, 2))
        overlap = any(
            b.startswith(a[at:])
            for a, b in product(markers, markers)
            for at in range(1, len(a))
        )
        if nested or overlap or re.search(r"[\\0-3]", "".join(markers)):
            raise ValueError(
                "markers must not overlap or contain each other, a backslash or a digit up to 3"
            )

    def escape(self, text: Column) -> Column:
        """A text without control strings."""
        for digit, control in enumerate((_ESCAPE, *astuple(self))):
            text = replace(text, lit(control), lit(f"{_ESCAPE}{digit}"))
        return text

    def unescape(self, text: Column) -> Column:
        """The inverse of `escape`."""
        for digit, control in reversed(list(enumerate((_ESCAPE, *astuple(self))))):
            text = replace(text, lit(f"{_ESCAPE}{digit}"), lit(control))
        return text

    def read_turns(self, formatted: Column) -> Column:
        """The `role` and `text` of every turn of a formatted text."""

        def read(turn: Column) -> Column:
            role = substring_index(substring_index(turn, self.body, 1), self.start, -1)
            text = substring_index(turn, self.body, -1)
            return struct(
                self.unescape(role).alias("role"), self.unescape(text).alias("text")
            )

        return transform(array_remove(split(formatted, rf"\Q{self.end}\E"), ""), read)

    def read_spans(self, formatted: Column, spans: Column) -> Column:
        """The unescaped text under each of the `spans` of a formatted text."""

        def cut_all(data: Column) -> Column:
            cuts = transform(
                spans,
                lambda span: substring(
                    data, span["start"] + 1, span["end"] - span["start"]
                ),
            )
            return transform(cuts, lambda cut: self.unescape(cut.cast("string")))

        return evaluate_once(formatted.cast("binary"), cut_all)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_per_part: int = 1024,
) -> DataFrame:
    """Render turns as `conv_id`, `part`, the `formatted` text, its `loss_spans` and a flag `whole`.

    The spans cover the assistant's texts, in UTF-8 bytes from `start` to before `end`. A part holds the turns of one
    stretch of `turns_per_part` numbers, so an ordinary conversation is one row and a huge one is spread over tasks.
    Its parts, in ascending order with null last, add up to its text. Part 0 is `whole` if there is no other.

    Turns are ordered by `turn`, null last, then by role and text. Null roles and texts are empty, and long texts stay
    whole. Repeated rows are all rendered. Rows with a null `conv_id` are one conversation. Other columns are ignored.
    No rows give no rows.
    """
    filled = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    parts = filled.withColumn("part", expr(f"turn div {turns_per_part}"))
    # A row without a text tells part 0 that there are other parts.
    notices = (
        parts.filter(~col("part").eqNullSafe(0))
        .select("conv_id", lit(0).alias("part"))
        .distinct()
    )
    text = template.escape(col("text"))
    rendered = concat(
        lit(template.start),
        template.escape(col("role")),
        lit(template.body),
        text,
        lit(template.end),
    )
    in_order = Window.partitionBy("conv_id", "part").orderBy(
        asc_nulls_last("turn"), "role", "text"
    )
    written = F.sum(octet_length(rendered)).over(
        in_order.rowsBetween(Window.unboundedPreceding, 0)
    )
    placed = union_by_name(parts, notices).withColumn(
        "end", (written - len(template.end.encode())).cast("int")
    )
    span = when(
        col("role") == "assistant",
        struct((col("end") - octet_length(text)).alias("start"), "end"),
    )
    listed = sort_array(
        collect_list(struct("end", rendered.alias("rendered"), span.alias("span")))
    )
    whole = (col("part").eqNullSafe(0) & (count("text") == count("*"))).alias("whole")
    gathered = placed.groupBy("conv_id", "part").agg(
        listed.alias("turns"), whole, count("text").alias("texts")
    )
    return gathered.filter(col("texts") > 0).select(
        "conv_id",
        "part",
        array_join("turns.rendered", "").alias("formatted"),
        array_compact("turns.span").alias("loss_spans"),
        "whole",
    )
