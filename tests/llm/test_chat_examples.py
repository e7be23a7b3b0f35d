"""Test that each reply yields one example and conversations round-trip through their examples.

All chat turns in these tests are synthetic.
"""

import hashlib
import random
import re

from pyspark.sql.functions import spark_partition_id

from lanewise.llm.chat_examples import build_prefix_examples, audit_round_trip

# Fragments of template delimiters and escape sequences, used to build template injection attempts.
FRAGMENTS = [
    "<",
    ">",
    "\\",
    "/",
    "turn",
    "role",
    "</turn>\n",
    "<turn><role>",
    "</role>",
    "$1",
    "🙂",
]


def make_conversations_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.selectExpr(
        "*", "1 AS turns", "2 AS stops", "3 AS example_no", "4 AS loss_chars"
    )


def expected_audit_row(conv_id, turns):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    replies = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return conv_id, len(turns), digest(transcript), len(replies), digest(replies)


def run_round_trip_audit(spark, rows, **options):
    return {
        row[:5]
        for row in audit_round_trip(
            make_conversations_df(spark, rows), **options
        ).collect()
    }


def test_loss_mask_covers_only_the_last_reply(spark):
    turns = [
        ("user", "hi"),
        ("assistant", "a </turn> b"),
        ("user", "so?"),
        ("assistant", "né"),
    ]
    rows = [(1, turn_no, *turn) for turn_no, turn in enumerate(turns)]
    rows += [(1, 4, "user", "bye"), (2, 0, "user", "anyone?")]

    first, second = sorted(
        build_prefix_examples(make_conversations_df(spark, rows[::-1])).collect()
    )

    assert first.text == (
        "<turn><role>user</role>hi</turn>\n<turn><role>assistant</role>a <\\/turn> b</turn>\n"
    )
    assert second.text == first.text + (
        "<turn><role>user</role>so?</turn>\n<turn><role>assistant</role>né</turn>\n"
    )
    loss_spans = [
        row.text[row.loss_start :][: row.loss_chars] for row in (first, second)
    ]
    assert loss_spans == ["a <\\/turn> b", "né"]


def test_escaping_prevents_template_injection(spark):
    rng = random.Random(1)

    def make_payload():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    def make_turn():
        return (
            rng.choice(["user", "assistant", "assistant", make_payload()]),
            make_payload(),
        )

    chats = {
        conv_id: [make_turn() for _ in range(rng.randint(1, 7))]
        for conv_id in range(400)
    }
    rows = [
        (key, n, *turn) for key, turns in chats.items() for n, turn in enumerate(turns)
    ]

    assert run_round_trip_audit(spark, rows, stripe=2) == {
        expected_audit_row(*chat) for chat in chats.items()
    }


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "word " * 300_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, "assistant", None),
        (1, 2, None, "who"),
        *[(None, 0, "assistant", long_text)] * 2,
    ]

    ordered = [
        ("user", "a"),
        ("user", "b"),
        ("assistant", ""),
        ("", "who"),
        ("assistant", "last"),
    ]
    assert run_round_trip_audit(spark, rows) == {
        expected_audit_row(1, ordered),
        expected_audit_row(None, [("assistant", long_text)] * 2),
    }


def test_empty_input_returns_no_rows(spark):
    assert run_round_trip_audit(spark, []) == set()


def test_long_conversation_is_expanded_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    rows = [(1, turn_no, "assistant", "on") for turn_no in range(1000)]

    examples_df = build_prefix_examples(make_conversations_df(spark, rows))

    result = examples_df.select("example_no", spark_partition_id()).collect()
    assert sorted(example_no for example_no, _ in result) == list(range(1000))
    assert len({partition_id for _, partition_id in result}) > 4


def test_plan_has_one_scan_and_no_python_udfs_or_joins(spark):
    rows = [
        (conv_id, turn, "assistant", "on")
        for conv_id in range(5)
        for turn in range(conv_id)
    ]
    audit_df = audit_round_trip(make_conversations_df(spark, rows), stripe=2)

    audit_df.collect()

    plan = (
        audit_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("Scan ") == 1
    assert not re.search("Python|Arrow|Pandas|Join", plan)
