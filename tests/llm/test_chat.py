import random

from pyspark.sql import functions as F

from farelane.frames import create_small_df
from farelane.llm import chat
from tests.comparing import get_executed_plan
from tests.llm.builders import add_conflicting_columns


def build_chat_examples(spark, turns, **options):
    """Expand synthetic turns into training examples and parse out each one's turns and reply."""
    turns_df = create_small_df(
        spark, turns, "conv_id bigint, turn bigint, role string, text string"
    )
    examples_df = chat.expand_replies(
        add_conflicting_columns(turns_df, "stop", "targets", "example"), **options
    )
    parsed_cols = {
        "turns": chat.parse_turns(F.col("text")),
        "reply": chat.trainable_text(),
    }
    return examples_df.withColumns(parsed_cols).orderBy("conv_id", "example")


def test_builds_one_example_per_reply_with_loss_only_on_that_reply(spark):
    roles = ["system", "user", "assistant", "user", "assistant", "user"]
    result = build_chat_examples(
        spark, [(1, n, role, f"🚕{n}") for n, role in enumerate(roles)][::-1]
    )
    first, second = result.collect()
    assert first.text == "<s>[SYS]🚕0[/SYS][INST]🚕1[/INST][REPLY]🚕2</s>"
    assert second.text == first.text + "[INST]🚕3[/INST][REPLY]🚕4</s>"
    assert [r.text[r.loss_start :][: r.loss_length] for r in (first, second)] == [
        "🚕2",
        "🚕4",
    ]
    assert (first.is_last, second.is_last) == (False, True)
    assert "Python" not in get_executed_plan(result)


def test_escapes_control_strings_and_does_not_truncate_long_conversations(spark):
    rng = random.Random(2)
    fragments = [
        *chat.CONTROL_STRINGS,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "INST]",
        "\n",
        "$1",
        "é",
        "",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    turns = [
        (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
        for _ in range(240)
    ]
    turns.append(("assistant", "long " * 50_000))
    rows = build_chat_examples(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)]
    ).collect()
    prefixes = [
        turns[: n + 1] for n, (role, _) in enumerate(turns) if role == "assistant"
    ]
    assert [list(map(tuple, row.turns)) for row in rows] == prefixes
    assert [row.reply for row in rows] == [prefix[-1][1] for prefix in prefixes]
    assert [row.example for row in rows] == list(range(len(prefixes)))


def test_handles_nulls_ties_duplicates_and_unanswered_turns(spark):
    turns = [
        (None, 0, "user", "alone"),
        (1, None, None, "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        *[(1, 1, "assistant", None)] * 2,
    ]
    rows = build_chat_examples(spark, turns, keep_unanswered=True).collect()
    assert [(row.conv_id, len(row.turns), row.reply) for row in rows] == [
        (None, 1, ""),
        (1, 3, ""),
        (1, 4, ""),
        (1, 5, ""),
    ]
    assert [turn.text for turn in rows[-1].turns] == ["a", "b", "", "", "last"]
    assert [len(row.turns) for row in build_chat_examples(spark, turns).collect()] == [
        3,
        4,
    ]
    assert build_chat_examples(spark, [], keep_unanswered=True).collect() == []
