"""Test chat layout parsing and chat template round trips. All conversations are synthetic."""

import json
import random
import re
from hashlib import sha256

import pytest
from pyspark.sql.functions import col

from rackledger.llm.chat_layouts import (
    LAYOUTS,
    Layout,
    TurnSpec,
    extract_turns,
    parse_records,
    detect_layouts,
)
from rackledger.llm.chat_template import ChatTemplate, format_conversations
from rackledger.llm.queries import conversation_digests
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import assert_rows, frame, get_physical_plan

pytestmark = pytest.mark.side_by_side

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
RECORDS = [
    {"prompt": "p", "completion": "c", "id": 7},
    {"system": "s", "prompt": "p", "response": "r"},
    {"instruction": "i", "input": "x", "output": "o", "text": "a rendered copy"},
    {"instruction": "i", "input": "", "output": "o"},
    {
        "messages": [
            {"role": "user", "content": "u"},
            None,
            {"content": None, "role": "assistant"},
        ]
    },
    {"conversations": [{"from": "human", "value": "h"}, {"from": "gpt", "value": "g"}]},
    {"question": "q"},
    {"completion": "c", "prompt": "p", "meta": {"lang": "en"}},
    {"title": "no chat at all"},
]


def run_parse_records(spark, records, layouts=LAYOUTS):
    return parse_records(
        frame(spark, "conv_id bigint, record string", enumerate(records)), layouts
    )


def test_normalizes_mixed_layouts_to_canonical_turns(spark):
    parsed_df = run_parse_records(spark, [*map(json.dumps, RECORDS), "{broken", None])
    conversations = [
        [("user", "p"), ("assistant", "c")],
        [("system", "s"), ("user", "p"), ("assistant", "r")],
        [("user", "i\n\nx"), ("assistant", "o")],
        [("user", "i"), ("assistant", "o")],
        [("user", "u"), ("assistant", None)],
        [("user", "h"), ("assistant", "g")],
        [("user", "q")],
        [("user", "p"), ("assistant", "c")],
    ]
    expected = [
        (conv_id, i, *turn)
        for conv_id, turns in enumerate(conversations)
        for i, turn in enumerate(turns)
    ]
    assert_rows(extract_turns(parsed_df), expected)
    layout_rows = detect_layouts(parsed_df).orderBy("conv_id").collect()
    assert (
        layout_rows[0].fingerprint
        == layout_rows[7].fingerprint
        != layout_rows[1].fingerprint
    )
    assert [row.layout for row in layout_rows[7:]] == [
        "prompt_completion",
        None,
        None,
        None,
    ]


def test_custom_layout_supports_nested_fields(spark):
    layouts = [
        Layout(
            "dialog",
            (TurnSpec(("said.text",), role_path="by.kind", each="data.steps"),),
        )
    ]
    record = {"data": {"steps": [{"by": {"kind": "bot"}, "said": {"text": "hello"}}]}}
    parsed_df = run_parse_records(spark, [json.dumps(record)], layouts)
    assert_rows(extract_turns(parsed_df, layouts), [(0, 0, "assistant", "hello")])


def test_formats_conversation_with_loss_spans(spark):
    df = frame(
        spark, TURNS_SCHEMA, [(1, 1, "assistant", "é</turn>\\"), (1, 0, "user", "hi")]
    )
    [result] = format_conversations(df).collect()
    assert (
        result.formatted
        == r"<turn>user<text>hi</turn><turn>assistant<text>é\3\0</turn>"
    )
    assert (result.loss_spans, result.whole) == ([(46, 52)], True)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|im_start|>", "[.]", "<|im_end|>\n")]
)
def test_adversarial_texts_and_roles_round_trip_across_parts(spark, template):
    rng = random.Random(1)
    fragments = [
        template.start,
        template.body,
        template.end,
        "\\",
        "\\0",
        "\\3",
        "1",
        "<",
        ">",
        "/turn",
        "\n",
        "😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(300)]
    turns = [
        (rng.choice(["user", "assistant", rng.choice(texts)]), text) for text in texts
    ]
    df = frame(spark, TURNS_SCHEMA, [(1, i, *turn) for i, turn in enumerate(turns)])
    parts = format_conversations(df, template, turns_per_part=50).orderBy("part")
    formatted = col("formatted")
    parsed = parts.select(
        template.read_turns(formatted),
        template.read_spans(formatted, col("loss_spans")),
    ).collect()
    assert len(parsed) == 6
    assert [turn for part, _ in parsed for turn in part] == turns
    assert [text for _, part in parsed for text in part] == [
        text for role, text in turns if role == "assistant"
    ]


@pytest.mark.parametrize(
    "markers",
    [("###", ":", ";"), ("<a>", "<a>b", "!"), ("<a", "a>", "!"), ("<1>", ":", ";")],
)
def test_rejects_ambiguous_markers(markers):
    with pytest.raises(ValueError, match="markers"):
        ChatTemplate(*markers)


def test_conversation_digests_handle_edge_cases_without_python_udfs(spark):
    ordered_turns = {
        1: [
            (-5000, "user", "early"),
            (0, None, None),
            (0, "user", "a"),
            (0, "user", "a"),
            (None, "assistant", "late"),
        ],
        2: [
            (0, "assistant", generate_text(1, 30_000)),
            (1, "assistant", ""),
            (10**12, "assistant", "😀"),
        ],
        3: [(0, "user", "short"), (1, "assistant", "and whole")],
        None: [(None, None, None)],
    }
    expected = []
    for conv_id, turns in ordered_turns.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(turns),
                digests[0],
                len(loss_text),
                digests[1],
                len(transcript) + 17 * len(turns),
            )
        )
    df = with_conflicting_columns(
        frame(
            spark,
            TURNS_SCHEMA,
            [
                (conv_id, *turn)
                for conv_id, turns in ordered_turns.items()
                for turn in turns[::-1]
            ],
        )
    )
    digests = conversation_digests(df)
    assert_rows(digests, expected)
    assert not re.search("Python|InArrow|Pandas", get_physical_plan(digests))
    assert conversation_digests(df.limit(0)).isEmpty()
