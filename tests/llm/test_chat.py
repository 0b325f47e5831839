"""Tests for chat formatting. The chat turns defined here are synthetic."""

import hashlib
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowtrail.llm.chat import ChatTemplate, digest_conversations, format_conversations
from rowtrail.llm.queries import chat_digests
from tests.llm.corpus import generate_text, stored, table
from tests.support import to_multiset

HEADER_TEMPLATE = ChatTemplate(
    "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>", ()
)
FRAGMENTS = [
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "INST]",
    "é",
    " ",
    "\n\n",
    "|eot_id|>",
    "|end_header_id|>",
]
EDGE_CASE_TURNS = [
    (None, 0, "user", "no id"),
    (0, None, "assistant", "unnumbered"),
    (0, 2, "assistant", None),
    (0, 2, "assistant", "</s>[INST] 😀 <\\/s>"),
    (0, 2, None, "<"),
    (0, -1, "tool[/INST]\n", ""),
    (1, 0, "assistant", "again"),
    (1, 0, "assistant", "again"),
    (2, 0, "assistant", generate_text(200_000, "long")),
    *(
        (3, n // 2, ("user", "assistant")[n % 2], f"turn {n % 50} é")
        for n in range(200)
    ),
]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        table(rows, conv_id="int64", turn="int64", role="string", text="string")
    )
    return turns_df.selectExpr(
        "*", "'extra' AS part", "'extra' AS position"
    ).repartition(3)


def reference_digests(rows):
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        assistant_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        full_digest, assistant_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (full_text, assistant_text)
        )
        yield conv_id, len(turns), full_digest, len(assistant_text), assistant_digest


@given(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join),
    st.sampled_from([ChatTemplate(), HEADER_TEMPLATE]),
)
def test_escapes_all_control_strings_reversibly(text, template):
    escaped = template.escape(pa.array([text]))[0].as_py()
    assert not [control for control in template.controls if control in escaped]
    assert template.unescape(escaped) == text


def test_formatted_text_and_loss_mask_match_known_values(spark):
    row = format_conversations(
        make_turns_df(spark, [(7, 1, "assistant", "é\\n</s>"), (7, 0, "user", "😀?")])
    ).first()
    assert row.text == "[INST]user[/INST]😀?</s>[INST]assistant[/INST]é\\n<\\/s></s>"
    assert (row.conv_id, row.part, row.is_last, row.loss_spans) == (
        7,
        0,
        True,
        [(45, 53)],
    )


def test_job_round_trips_conversations(spark, medium_dir):
    rows = stored(medium_dir, "conversations", "conv_id", "turn", "role", "text")
    assert to_multiset(
        chat_digests(spark, medium_dir).drop("formatted_chars")
    ) == to_multiset(reference_digests(rows))


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_edge_case_and_split_conversations_round_trip(
    any_spark, tiny_batches, template
):
    formatted_df = format_conversations(
        make_turns_df(any_spark, EDGE_CASE_TURNS), template, turns_per_part=16
    )
    assert to_multiset(
        formatted_df.filter("conv_id = 3").select("part", "is_last")
    ) == to_multiset((n, n == 12) for n in range(13))
    assert to_multiset(
        digest_conversations(formatted_df, template).drop("formatted_chars")
    ) == to_multiset(reference_digests(EDGE_CASE_TURNS))


@pytest.mark.parametrize("turn_end", ["<<SYS>>", "\n", "[INST]x"])
def test_rejects_templates_that_cannot_be_escaped(turn_end):
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(turn_end=turn_end)


def test_empty_table(spark):
    assert (
        digest_conversations(format_conversations(make_turns_df(spark, []))).collect()
        == []
    )
