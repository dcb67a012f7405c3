"""Tests that formatted chats round-trip losslessly. All turns are synthetic test data."""

import random
import re

import pytest
from pyspark.sql import functions as F

from labelmill.errors import SettingsError
from labelmill.llm.chat_format import ChatTemplate, format_chats
from labelmill.operators.frames import create_small_dataframe
from tests.helpers import max_partition_fraction, physical_plan

SCHEMA = "conv_id long, turn long, role string, text string"
CHATML = ChatTemplate(
    "<|im_start|>", "<|im_sep|>", "<|turn|>", "<|im_end|>\n", reserved=()
)


def test_merges_consecutive_same_role_turns_and_masks_only_assistant_text(spark):
    turns = [
        (1, 3, "assistant", "😀"),
        (1, 0, "user", "Hi"),
        (1, 2, "assistant", "</s>"),
        (1, 1, "user", "a < b \\"),
    ]
    chats = format_chats(create_small_dataframe(spark, turns, SCHEMA))
    (chat,) = chats.collect()
    assert (
        chat.formatted
        == r"<s>user<text>Hi<sep>a < b \</s><s>assistant<text><\/s><sep>😀</s>"
    )
    assert [chat.formatted[start:end] for start, end in chat.loss_spans] == [
        r"<\/s>",
        "😀",
    ]
    assert not re.search("Python|Arrow", physical_plan(chats))


@pytest.mark.parametrize("template", [ChatTemplate(), CHATML])
def test_arbitrary_roles_and_texts_round_trip(spark, template):
    rng = random.Random(0)
    parts = [
        *template.controls,
        *(control[1:] for control in template.controls),
        "<",
        "[",
        "\\",
        "\n",
        "😀",
        "$0",
    ]

    def make_text():
        return "".join(rng.choices(parts, k=rng.randrange(7)))

    chats = [
        [
            (rng.choice(["user", "assistant", make_text()]), make_text())
            for _ in range(6)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    formatted = format_chats(
        create_small_dataframe(spark, rng.sample(rows, len(rows)), SCHEMA), template
    )
    output = F.col("formatted")
    spans = F.col("loss_spans")
    parsed = formatted.select(
        "conv_id", template.parse(output), template.masked_texts(output, spans)
    )
    for conv_id, turns, masked in parsed.collect():
        assert turns == chats[conv_id] and masked == [
            text for role, text in turns if role == "assistant"
        ]


def test_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
        *[(None, 0, "user", "a")] * 2,
    ]
    turns = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        dict.fromkeys(["segment", "turns", "pieces"], F.lit(9))
    )
    assert {chat.segment: chat.formatted for chat in format_chats(turns).collect()} == {
        0: "<s><text></s><s>user<text>a<sep>a<sep>b</s>",
        None: "<s>user<text>last</s>",
    }
    assert format_chats(turns.limit(0)).collect() == []


def test_long_conversation_does_not_skew_partitions(spark, as_if_large):
    text = F.when(F.col("id") == 0, F.repeat(F.lit("<s>"), 300_000)).otherwise("ok")
    turns = (
        spark.range(20_000)
        .select(F.lit(1), "id", F.lit("assistant"), text)
        .toDF("conv_id", "turn", "role", "text")
    )
    chats = format_chats(turns, turns_per_segment=100)
    assert max_partition_fraction(chats) < 0.4
    assert tuple(chats.agg(F.count("*"), F.sum(F.size("loss_spans"))).first()) == (
        200,
        20_000,
    )


@pytest.mark.parametrize("closing", ["", ">", "<s>", "<s>x", "<a<b>", "<\\>"])
def test_rejects_ambiguous_control_tokens(closing):
    with pytest.raises(SettingsError):
        ChatTemplate(closing=closing)
