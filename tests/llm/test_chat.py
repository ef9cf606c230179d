"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict
from dataclasses import replace
from itertools import product

import pytest
from pyspark.sql import functions as F

from recordferry.llm import chat, queries
from recordferry.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    format_conversations,
)
from recordferry.operators.frames import create_local_dataframe
from tests.llm.corpus import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows, get_physical_plan


def turns(spark, rows):
    return create_local_dataframe(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )


def parse_conversations(formatted_df):
    conversations = {}
    for row in (
        formatted_df.withColumn("turns", chat.parse_turns(F.col("text")))
        .orderBy("part")
        .collect()
    ):
        conversations.setdefault(row.conv_id, []).extend(map(tuple, row.turns))
    return conversations


def test_segments_have_loss_flags(spark):
    rows = [
        (1, 2, "assistant", "é </s>"),
        (1, 0, "system", "be brief"),
        (1, 1, "user", "📦?"),
    ]
    formatted_df = format_conversations(turns(spark, rows))
    (row,) = formatted_df.collect()
    assert row.text == r"<<SYS>>be brief<</SYS>>[INST]📦?[/INST]<s>é <\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [r"é <\/s>"]
    assert (row.loss_spans, row.is_valid, row.first_fault) == ([(41, 7)], True, None)
    assert "Python" not in get_physical_plan(queries.chat_digests(formatted_df))


@pytest.mark.parametrize("part_turns", [2, 512])
def test_state_machine_accepts_exactly_the_declared_role_sequences(spark, part_turns):
    role_sequences = [
        roles
        for n in range(1, 6)
        for roles in product(["system", "user", "assistant", "tool"], repeat=n)
    ]
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(role_sequences)
        for turn, role in enumerate(roles)
    ]

    def find_first_invalid_turn(roles):
        initials = "".join(role[0] for role in roles)
        return (
            None
            if re.fullmatch("s?(ua)+", initials)
            else re.match("s?(ua)*u?", initials).end() + 1
        )

    validation_df = format_conversations(
        turns(spark, rows), part_turns=part_turns
    ).select("conv_id", "first_fault")
    assert_rows(
        validation_df.distinct(),
        list(enumerate(map(find_first_invalid_turn, role_sequences))),
    )


def test_adversarial_texts_and_roles_round_trip(spark):
    rng = random.Random(0)
    markers = INSTRUCTION_TEMPLATE.markers
    fragments = [
        *markers,
        *(marker[:-1] for marker in markers),
        *"<[/>]\\\\\n\r\x85$📦",
        "\\E",
        "$0",
    ]

    def generate_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    expected = {
        n: [
            (
                rng.choice(["user", "assistant", generate_fuzz_text()]),
                generate_fuzz_text(),
            )
            for _ in range(5)
        ]
        for n in range(300)
    }
    rows = [
        (n, turn, *message)
        for n, messages in expected.items()
        for turn, message in enumerate(messages)
    ]
    formatted_df = format_conversations(turns(spark, rows))
    assert parse_conversations(formatted_df) == expected
    loss_texts = [
        (n, "".join(text for role, text in messages if role == "assistant"))
        for n, messages in expected.items()
    ]
    assert_rows(
        formatted_df.select(
            "conv_id", chat.extract_loss_text(F.col("text"), F.col("loss_spans"))
        ),
        loss_texts,
    )


def test_handles_nulls_ties_duplicates_and_long_text(spark):
    long_text = "[INST]" * 300_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(turns(spark, [*rows, (None, 0, "user", long_text)]))
    )
    expected = [("user", "a"), ("user", "a"), ("user", "b"), ("", ""), ("user", "last")]
    assert parse_conversations(formatted_df) == {
        1: expected,
        None: [("user", long_text)],
    }
    assert_rows(formatted_df.select("conv_id", "first_fault"), [(1, 2), (None, 2)])


def test_skewed_conversation_is_split_and_digest_covers_all_parts(spark, large_inputs):
    messages = [(["user", "assistant"][n % 2], f"turn {n}") for n in range(1000)]
    rows = [(0, n, *message) for n, message in enumerate(messages)] + [
        (n, 0, "user", "hi") for n in range(1, 200)
    ]
    formatted_df = format_conversations(turns(spark, rows), part_turns=99)
    assert formatted_df.filter("conv_id = 0 AND is_valid").count() == 11
    digest = queries.chat_digests(formatted_df).filter("conv_id = 0").first()
    transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for _, text in messages[1::2])
    hashes = [
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    ]
    assert digest[1:5] == (1000, hashes[0], len(loss_text), hashes[1])


def test_custom_template_includes_closing_marker_in_loss(spark):
    answer_role = Role(
        "<|a|>", "<|end|>", then=[], may_end=True, text_loss=True, closing_loss=True
    )
    template = ChatTemplate(
        {"q": Role("<|q|>", "<|end|>", then=["a"]), "a": answer_role}, first=["q"]
    )
    row = format_conversations(
        turns(spark, [(1, 0, "q", "x"), (1, 1, "a", "y")]), template
    ).first()
    assert (row.text, row.loss_spans, row.is_valid) == (
        "<|q|>x<|end|><|a|>y<|end|>",
        [(18, 1), (19, 7)],
        True,
    )


@pytest.mark.parametrize(
    "markers", [("#", "[B]", "[C]"), ("[INST]", "[B]", "[C]"), ("[A]", ">>x", "[C]")]
)
def test_rejects_ambiguous_templates(markers):
    with pytest.raises(ValueError):
        replace(INSTRUCTION_TEMPLATE, other_markers=markers)


def test_handles_empty_input(spark):
    assert queries.chat_digests(format_conversations(turns(spark, []))).collect() == []


def test_all_sample_conversations_round_trip(spark, data_dir):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in read_sample_rows(
        data_dir, "conversations", "conv_id", "turn", "role", "text"
    ):
        conversations[conv_id].append((turn, role, text or ""))
    expected = []
    for conv_id, messages in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        loss_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        expected.append((conv_id, len(messages), *hashes))
    digests_df = queries.chat_digests(
        format_conversations(queries.read_table(spark, data_dir, "conversations"))
    )
    assert_rows(
        digests_df.select("conv_id", "n_turns", "turns_sha256", "loss_sha256"), expected
    )
