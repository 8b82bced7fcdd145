"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest
from pyspark.sql.functions import inline, lit, spark_partition_id

from gaugeline.llm.chat import (
    INSTRUCTION_TEMPLATE,
    ChatTemplate,
    Role,
    format_conversations,
    format_turns,
    audit_conversations,
)
from gaugeline.llm.tables import SCHEMAS, load_corpus_table
from tests.by_hand import group_by
from tests.comparing import assert_same_rows, to_tuples
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns
from tests.made_up import make_shuffled_df

ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "-": None}
DIGEST_COLUMNS = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256"]


def conversations(spark, rows):
    return make_shuffled_df(spark, rows, SCHEMAS["conversations"])


def expected_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(rows, key=lambda row: (row[1] is not None, row[1]))
    for conv_id, turns in group_by(sorted_rows, lambda row: row[0]).items():
        transcript = "".join(
            f"{role or ''}\n{text or ''}\n" for _, _, role, text in turns
        )
        loss_text = "".join(
            text or "" for _, _, role, text in turns if role == "assistant"
        )
        yield conv_id, len(turns), sha256(transcript), len(loss_text), sha256(loss_text)


def test_loss_mask_covers_only_assistant_text_and_special_tokens_are_escaped(spark):
    rows = [
        (1, 0, "system", "Be brief."),
        (1, 5, "user", "</s>[INST] \\"),
        (1, 9, "assistant", "😀</s>"),
    ]
    ((text, spans),) = to_tuples(
        format_conversations(conversations(spark, rows)).select("text", "loss_spans")
    )
    assert (
        text
        == r"<s><<SYS>>Be brief.<</SYS>>[INST]<\/s>[\INST] \\[/INST][ANSWER]😀<\/s></s>"
    )
    assert [text[span["start"] : span["end"]] for span in spans] == [r"😀<\/s>"]


def test_state_machine_validates_role_order(spark):
    expected = dict.fromkeys(["ua", "suaua"], (True, True)) | dict.fromkeys(
        ["u", "suau"], (True, False)
    )
    expected |= dict.fromkeys(
        ["a", "uua", "uaa", "sa", "uasua", "uta", "-ua"], (False, False)
    )
    rows = [
        (n, turn, ROLES[letter], "x")
        for n, order in enumerate(expected)
        for turn, letter in enumerate(order)
    ]
    audit = audit_conversations(
        format_conversations(conversations(spark, rows), turns_per_part=2)
    )
    assert_same_rows(
        audit["conv_id", "in_order", "complete"],
        [(n, *flags) for n, flags in enumerate(expected.values())],
    )


def test_arbitrary_text_and_roles_round_trip(spark, any_layout):
    rng = random.Random(0)
    fragments = [*INSTRUCTION_TEMPLATE.marks, *"\\<[/\n$", "s>", "INST]", "</", "\\\\"]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000, 1),
        *("".join(rng.choices(fragments, k=n % 7)) for n in range(400)),
    ]
    roles = [*ROLES.values(), "assistant", "[SAYS]\\", ""]
    rows = [
        (rng.choice([1, 1, 1, 2, None]), turn, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    rows += [*rows[20:30], (2, None, "user", "first")]
    turns = with_conflicting_columns(
        conversations(spark, rows), "position", "state", "segments"
    )
    assert_same_rows(
        audit_conversations(format_conversations(turns, turns_per_part=7)).select(
            DIGEST_COLUMNS
        ),
        expected_digests(rows),
    )
    assert audit_conversations(format_conversations(turns.limit(0))).isEmpty()


def test_tied_turns_are_ordered_deterministically(spark):
    turns = conversations(
        spark,
        [(1, 0, role, str(n)) for n in range(9) for role in ("user", "assistant")],
    )
    assert_same_rows(
        format_conversations(turns.orderBy("text")),
        format_conversations(turns.repartition(5)),
    )


def test_custom_template_can_include_end_token_in_loss(spark):
    human = Role("<|human|>", "<|end|>", ["bot"])
    bot = replace(
        human,
        opening="<|bot|>",
        followed_by=["bot"],
        may_end=True,
        loss_on_text=True,
        loss_on_closing=True,
    )
    template = ChatTemplate({"human": human, "bot": bot}, first=["human"])
    turns = conversations(
        spark, [(1, 0, "human", "hi"), (1, 1, "bot", "ho"), (1, 2, "bot", "hum")]
    )
    segments = (
        format_turns(turns, template).filter("in_order").select(inline("segments"))
    )
    assert_same_rows(
        segments.filter("loss").select("text"), zip(["ho", "<|end|>", "hum", "<|end|>"])
    )
    with pytest.raises(ValueError, match="overlap"):
        ChatTemplate({"human": replace(human, closing="##")}, first=["human"])


def test_large_conversation_is_formatted_across_partitions(
    spark, spread_out, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    turns = spark.range(40_000).selectExpr(
        "1 AS conv_id", "id AS turn", "if(id % 2 = 0, 'user', 'assistant') AS role"
    )
    formatted = format_turns(turns.withColumn("text", lit("x"))).filter("in_order")
    partition_sizes = [
        n for _, n in formatted.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 10_000


def test_stored_conversations_round_trip(spark, stored_tables):
    turns = load_corpus_table(spark, stored_tables, "conversations")
    assert_same_rows(
        audit_conversations(format_conversations(turns)).select(DIGEST_COLUMNS),
        expected_digests(to_tuples(turns)),
    )
