import random
from itertools import groupby

import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    read_pandas_table,
    with_conflicting_columns,
)
from tillroll.llm.chat import ChatTemplate, format_conversations
from tillroll.llm.corpus import CONVERSATIONS_SCHEMA, read_conversations
from tillroll.operators.shaping import create_local_dataframe

# All conversation turns in this file are synthetic test data.
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "?": "narrator",
    "0": None,
}
CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    control=("<|im_start|>", "<|im_end|>", "###"),
    loss={"assistant": ("content", "footer")},
)


def collect_formatted_parts(spark, rows, template=ChatTemplate(), **options) -> dict:
    """Return the ordered parts by conversation ID, each with the turns parsed from its formatted text."""
    turns_df = with_conflicting_columns(
        create_local_dataframe(spark, rows, CONVERSATIONS_SCHEMA).repartition(3)
    )
    result = format_conversations(turns_df, template, **options)
    parts = (
        result.withColumn("read", template.read_turns(result.text))
        .orderBy("conv_id", "part")
        .collect()
    )
    return {
        conv_id: list(group)
        for conv_id, group in groupby(parts, lambda part: part.conv_id)
    }


def make_conversation(conv_id: int, roles: str) -> list[tuple]:
    return [
        (conv_id, turn, ROLES[role], f"text {turn}") for turn, role in enumerate(roles)
    ]


def flatten_turns(parts: list) -> list[tuple]:
    return [tuple(turn) for part in parts for turn in part.read]


def test_default_loss_mask_covers_only_assistant_content(spark, medium_shop):
    all_turns = read_pandas_table(medium_shop, "conversations").sort_values("turn")
    rows = format_conversations(read_conversations(spark, medium_shop)).collect()
    assert len(rows) == all_turns.conv_id.nunique()
    for row in rows:
        turns = all_turns[all_turns.conv_id == row.conv_id]
        assert [segment.text for segment in row.segments if segment.loss] == list(
            turns.text[turns.role == "assistant"]
        )
        assert row.text == "".join(
            f"<turn {role}>\n{text}</turn>\n"
            for role, text in zip(turns.role, turns.text)
        )
        assert row.status == (
            "valid" if turns.role.iloc[-1] == "assistant" else "unfinished"
        )


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_turn_order_is_validated_across_parts(spark, part_turns):
    expected_statuses = {
        "suataua": "valid",
        "ua" * 40: "valid",
        "su": "unfinished",
        "aua": "wrong role when start",
        "ua" * 20 + "s" + "ua" * 20: "wrong role when answered",
        "u?a": "wrong role when asked",
        "s0": "wrong role when instructed",
    }
    rows = [
        row
        for conv_id, roles in enumerate(expected_statuses)
        for row in make_conversation(conv_id, roles)
    ]
    parts_by_conv_id = collect_formatted_parts(spark, rows, part_turns=part_turns)
    for conv_id, (roles, status) in enumerate(expected_statuses.items()):
        parts = parts_by_conv_id[conv_id]
        assert [part.part for part in parts] == list(range(len(parts)))
        assert {(part.n_parts, part.status) for part in parts} == {(len(parts), status)}
        assert max(part.n_turns for part in parts) <= part_turns
        assert flatten_turns(parts) == [
            (role or "", text) for _, _, role, text in make_conversation(conv_id, roles)
        ]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), CHATML], ids=["default", "chatml"]
)
def test_control_strings_are_escaped_reversibly(spark, template):
    rng = random.Random(0)
    fragments = [
        *template.control,
        template.header,
        template.footer,
        *"\\<#$\n😀",
        "\\\\",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 8))) for _ in range(400)
    ] + EDGE_CASE_TEXTS
    roles = rng.choices(["user", "assistant", "we ird>\n</turn>"], k=len(texts))
    (part,) = collect_formatted_parts(
        spark, [(1, n, *turn) for n, turn in enumerate(zip(roles, texts))], template
    )[1]
    assert flatten_turns([part]) == [
        (role, text or "") for role, text in zip(roles, texts)
    ]
    contents = [segment.text for segment in part.segments if segment.kind == "content"]
    assert not any(
        control in content for content in contents for control in template.control
    )


def test_template_controls_loss_mask(spark):
    (part,) = collect_formatted_parts(spark, make_conversation(1, "ua"), CHATML)[1]
    assert [segment.text for segment in part.segments if segment.loss] == [
        "text 1",
        "<|im_end|>\n",
    ]


def test_handles_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", None),
    ]
    rows += [(None, 0, "user", "x")] * 2
    assert [
        text for _, text in flatten_turns(collect_formatted_parts(spark, rows)[None])
    ] == ["x", "x", "", "b", "last"]
    assert collect_formatted_parts(spark, []) == {}


@pytest.mark.parametrize(
    "fault",
    [{"header": "no role"}, {"footer": "\n"}, {"footer": "##", "control": ("##",)}],
)
def test_rejects_templates_that_cannot_round_trip(fault):
    with pytest.raises(ValueError):
        ChatTemplate(**fault)
