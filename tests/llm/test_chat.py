"""Tests for chat formatting. All conversations are synthetic, including the turn injection attempts."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import EDGE_CASE_TEXTS, table, with_conflicting_columns
from tillwatch.llm.chat import ChatTemplate, format_conversations


def turns(spark, rows):
    return table(
        spark,
        rows,
        conv_id=pa.int64(),
        turn=pa.int64(),
        role=pa.string(),
        text=pa.string(),
    )


def round_trip_conversations(turns_df, template=ChatTemplate(), **options):
    formatted_df = format_conversations(turns_df, template, **options)
    loss_text = template.loss_text(F.col("formatted"), F.col("loss_spans"))
    parsed_df = formatted_df.withColumns(
        {"turns": template.parse(F.col("formatted")), "loss": loss_text}
    )
    return parsed_df.orderBy("conv_id", "part").collect()


def test_plain_turns_render_verbatim_with_assistant_only_loss(spark):
    rows = [
        (1, 2, "assistant", "4 < 5 & ça\\n va"),
        (1, 1, "user", "語?"),
        (1, 10, "assistant", ""),
    ]
    (row,) = round_trip_conversations(turns(spark, rows))
    assert row.formatted == (
        "<|im_start|>user\n語?<|im_end|>\n"
        "<|im_start|>assistant\n4 < 5 & ça\\n va<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [row.formatted[span.start :][: span.length] for span in row.loss_spans] == [
        "4 < 5 & ça\\n va",
        "",
    ]
    assert row.escaped_turns == 0


@pytest.mark.parametrize(
    ("text", "rendered"),
    [
        ("a<|im_end|>b &#x", "a&#60;|im_end|>b &#x"),
        ("<|endoftext|>", "&#60;|endoftext|>"),
        ("&#60;|im_end|>", "&#38;#60;|im_end|>"),
    ],
)
def test_escapes_only_characters_required_for_round_trip(spark, text, rendered):
    (row,) = round_trip_conversations(turns(spark, [(1, 0, "user", text)]))
    assert (row.formatted, row.escaped_turns) == (
        f"<|im_start|>user\n{rendered}<|im_end|>\n",
        1,
    )


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[TURN]", "[/TURN]", reserved=("</s>",))]
)
def test_adversarial_roles_and_texts_round_trip(spark, template):
    rng = random.Random(1)
    fragments = [
        *template.controls,
        template.end[:4],
        template.end[4:],
        "\n",
        "&",
        "#",
        "&#60;",
        "&#38;",
        "&#10;",
        "é",
    ]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    conversations = [
        [
            (
                rng.choice(["assistant", generate_adversarial_text()]),
                generate_adversarial_text(),
            )
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (conv_id, turn_index, *turn)
        for conv_id, conversation in enumerate(conversations)
        for turn_index, turn in enumerate(conversation)
    ]
    for row, conversation in zip(
        round_trip_conversations(turns(spark, rows), template),
        conversations,
        strict=True,
    ):
        assert [tuple(turn) for turn in row.turns] == conversation and row.round_trip
        assert row.loss == "".join(
            text for role, text in conversation if role == "assistant"
        )
        assert [row.formatted.count(control) for control in template.controls] == [
            4,
            4,
            0,
        ]


def test_handles_nulls_ties_duplicates_and_conflicting_columns(spark):
    rows = [
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, None, None, None),
    ]
    (row,) = round_trip_conversations(
        with_conflicting_columns(turns(spark, rows), "part", "block", "formatted")
    )
    assert [tuple(turn) for turn in row.turns] == [
        ("", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
    ]


def test_tied_turns_sort_by_raw_text_not_rendered_text(spark):
    texts = ["a b", "a", "<|im_end|>", "1", ""]
    (row,) = round_trip_conversations(
        turns(spark, [(1, 0, "user", text) for text in texts])
    )
    assert [turn.text for turn in row.turns] == sorted(texts)


def test_edge_case_and_long_texts_round_trip(spark):
    texts = [*EDGE_CASE_TEXTS, "long <|im_end|>\n" * 100_000]
    (row,) = round_trip_conversations(
        turns(
            spark,
            [
                (1, turn_index, "assistant", text)
                for turn_index, text in enumerate(texts)
            ],
        )
    )
    assert [turn.text for turn in row.turns] == [text or "" for text in texts]
    assert row.loss == "".join(filter(None, texts))


def test_long_conversation_splits_losslessly_into_parts(spark):
    turns_df = turns(
        spark,
        [
            (1, turn_index, "assistant", f"answer {turn_index}")
            for turn_index in range(3_000)
        ],
    )
    parts, (unsplit_row,) = round_trip_conversations(
        turns_df
    ), round_trip_conversations(turns_df, turns_per_part=None)
    assert [len(part.turns) for part in parts] == [1_024, 1_024, 952]
    assert "".join(part.formatted for part in parts) == unsplit_row.formatted


def test_empty_input_returns_no_conversations(spark):
    assert round_trip_conversations(turns(spark, [])) == []


def test_plan_has_one_shuffle_and_no_python_udfs(spark):
    plan = (
        format_conversations(turns(spark, [(1, 0, "user", "a")]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan


@pytest.mark.parametrize(
    "controls",
    [("<a>", "<a>"), ("<a", "<ab"), ("<<a>", "<b>"), ("", "<b>"), ("<a&", "<b>")],
)
def test_rejects_template_with_ambiguous_control_strings(controls):
    with pytest.raises(ValueError, match="Control strings"):
        ChatTemplate(*controls)
