"""Round-trip tests for chat formatting. All conversations are synthetic."""

import random
import re

import pytest
from pyspark.sql import functions as F

from chattermap.llm.chat import ChatTemplate, format_conversations
from tests.support import get_physical_plan, rows_of

BRACKET_TEMPLATE = ChatTemplate("[ROLE]", "[SAYS]", "[AND]", "</s>")
FRAGMENTS = [
    *"<[\\|>]\n a👩$\ufeff",
    *"<|end|> <|turn|> |more|> <\\|text|> /s> [INST] AND]".split(),
]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return turns_df.withColumns(
        {name: F.lit("extra") for name in ("part", "rank", "possible")}
    )


def test_merges_adjacent_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 2, "assistant", "Yes </s>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a < b \\ c"),
        (1, None, "assistant", None),
        (None, 0, "user", "nobody's"),
    ]
    formatted_df = format_conversations(make_turns_df(spark, rows))
    expected_text = (
        "<|turn|>user<|text|>Hi<|more|>a < b \\ c<|end|>"
        "<|turn|>assistant<|text|>Yes <\\/s><|more|><|end|>"
    )
    expected_spans = [{"start": 71, "length": 9}, {"start": 88, "length": 0}]
    assert rows_of(formatted_df) == [(1, 0, 4, 2, expected_text, expected_spans, None)]
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(formatted_df))


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
@pytest.mark.parametrize("part_turns", [None, 64])
def test_random_turns_round_trip_with_and_without_part_limit(
    spark, template, part_turns
):
    rng = random.Random(0)

    def make_random_text(max_fragments: int) -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randint(0, max_fragments)))

    rows = [
        (
            max(0, rng.randint(-100, 200)),
            rng.choice([None, *range(8)]),
            rng.choice(["user", "assistant", "assistant", None, make_random_text(3)]),
            rng.choice(
                [None, make_random_text(12), make_random_text(12), make_random_text(12)]
            ),
        )
        for _ in range(1500)
    ]
    rows += [*rows[:50], (500, 0, "assistant", "<" + "\\" * 300_000 + "|end|>")]
    formatted_col = F.col("formatted")
    parts_df = format_conversations(
        make_turns_df(spark, rows), template, part_turns
    ).select(
        "conv_id",
        "part",
        template.read_turns(formatted_col, F.col("continued_role")),
        template.read_trained_text(formatted_col, F.col("loss_spans")),
    )
    actual = []
    for conv_id, part, turns, trained_text in sorted(parts_df.collect()):
        assert len(turns) <= part_turns if part_turns else part == 0
        assert trained_text == "".join(
            text for role, text in turns if role == "assistant"
        )
        actual += [(conv_id, *turn) for turn in turns]
    sorted_rows = sorted(
        (c, n is None, n or 0, role or "", text or "") for c, n, role, text in rows
    )
    assert actual == [
        (conv_id, role, text) for conv_id, _, _, role, text in sorted_rows
    ]


@pytest.mark.parametrize("count", [1, 2, 3, 1024, 1025, 60_000])
def test_conversation_of_any_length_produces_one_row(spark, count):
    rows = [(1, n, "assistant" if n % 3 else "user", f"é{n}") for n in range(count)]
    trained_col = ChatTemplate().read_trained_text(
        F.col("formatted"), F.col("loss_spans")
    )
    [actual] = (
        format_conversations(make_turns_df(spark, rows))
        .withColumn("trained", trained_col)
        .collect()
    )
    responses = [text for _, _, role, text in rows if role == "assistant"]
    assert (actual.n_turns, actual.n_messages) == (
        count,
        sum(n % 3 < 2 for n in range(count)),
    )
    assert [
        actual.formatted[start : start + length] for start, length in actual.loss_spans
    ] == responses
    assert actual.trained == "".join(responses)


@pytest.mark.parametrize("part_turns", [1, 3])
def test_message_stays_merged_across_part_boundaries(spark, part_turns):
    roles = ["user", *["assistant"] * 6, None, None]
    turns_df = make_turns_df(
        spark, [(1, n, role, str(n)) for n, role in enumerate(roles)]
    )
    formatted_df = format_conversations(turns_df, part_turns=part_turns)
    parts = sorted(formatted_df.collect())
    assert "".join(part.formatted for part in parts) == (
        "<|turn|>user<|text|>0<|end|>"
        "<|turn|>assistant<|text|>1<|more|>2<|more|>3<|more|>4<|more|>5<|more|>6<|end|>"
        "<|turn|><|text|>7<|more|>8<|end|>"
    )
    assert sum(part.n_messages for part in parts) == 3
    assert {part.n_turns for part in parts} == {part_turns}
    with pytest.raises(Exception, match="needs its continued_role"):
        formatted_df.select(ChatTemplate().read_turns(F.col("formatted"))).collect()


@pytest.mark.parametrize("marker", ["<<", "#", "a\\b", "|end"])
def test_rejects_marker_that_cannot_be_escaped(marker):
    with pytest.raises(ValueError):
        ChatTemplate(end=marker)


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(make_turns_df(spark, [])).count() == 0
