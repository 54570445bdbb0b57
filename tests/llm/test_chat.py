"""Tests for chat formatting. All conversations defined here are synthetic."""

import random
from hashlib import sha256
from itertools import groupby

import pytest

from tasteweave.llm import chat
from tasteweave.llm.tables import SCHEMAS, read_table
from tests.llm.support import assert_native, read_table_rows, with_clashing_columns
from tests.support import assert_rows_equal, make_df

TURNS_SCHEMA = SCHEMAS["conversations"]


def compute_digests(turns: list[tuple]) -> list[tuple]:
    sorted_turns = sorted(
        (str(conv), turn is None, turn or 0, role or "", text or "", conv)
        for conv, turn, role, text in turns
    )
    digests = []
    for conv_id, rows in groupby(sorted_turns, lambda row: row[-1]):
        messages = [row[3:5] for row in rows]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages).encode()
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        loss_fields = len(assistant_text), sha256(assistant_text.encode()).hexdigest()
        digests.append(
            (conv_id, len(messages), sha256(transcript).hexdigest(), *loss_fields)
        )
    return digests


def run_audit(turns, template=chat.CHATML, **options) -> list[tuple]:
    rendered = chat.render_conversations(
        chat.format_segments(turns, template, **options), template
    )
    return [row[:5] for row in chat.audit_conversations(rendered, template).collect()]


def test_round_trip_preserves_conversations(corpus):
    turns = read_table(*corpus, "conversations")
    assert_native(
        chat.audit_conversations(chat.render_conversations(chat.format_segments(turns)))
    )
    assert_rows_equal(
        run_audit(turns), compute_digests(read_table_rows(corpus[1], "conversations"))
    )


@pytest.mark.parametrize(
    "template",
    [chat.CHATML, chat.ChatTemplate("[[", ": ", "\\E.*", "", reserved=["'"])],
)
def test_round_trip_handles_control_strings_nulls_and_ties(spark, template):
    rng = random.Random(1)
    fragments = [
        template.turn_start,
        template.turn_end,
        template.role_end,
        *template.reserved,
        *"⟦⟧012<|>\n😀",
        "⟦1⟧",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    column_choices = (
        [None, 1, 2, 3],
        [None, *range(-9, 30)],
        [None, "user", "assistant", "assistant", random_text(), random_text()],
    )
    turns = [
        (
            *map(rng.choice, column_choices),
            rng.choice([None, random_text(), random_text()]),
        )
        for _ in range(400)
    ]
    turns += [*turns[:20], (4, 0, "assistant", "long " * 100_000)]
    assert_rows_equal(
        run_audit(
            with_clashing_columns(make_df(spark, turns, TURNS_SCHEMA)),
            template,
            stretch_turns=4,
        ),
        compute_digests(turns),
    )


def test_segments_set_loss_mask_and_escape_control_strings(spark):
    turns = make_df(
        spark, [(1, 5, "assistant", "no<|im_end|>"), (1, 2, "user", "hi")], TURNS_SCHEMA
    )
    segments = chat.format_segments(
        turns, chat.ChatTemplate(trained_parts=["text", "footer"])
    )
    assert [
        (row.text, row.loss) for row in segments.orderBy("segment_no").collect()
    ] == [
        ("<|im_start|>user\n", False),
        ("hi", False),
        ("<|im_end|>\n", False),
        ("<|im_start|>assistant\n", False),
        ("no⟦2⟧", True),
        ("<|im_end|>\n", True),
    ]


@pytest.mark.parametrize("stretch_turns", [1, 2, 1024])
def test_role_validation_is_independent_of_chunk_size(spark, stretch_turns):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "?": None}
    expected = {
        "suaua": (True, True),
        "uatta": (True, True),
        "uau": (True, False),
        "aua": (False, True),
    }
    expected |= {"uaaua": (False, True), "uasua": (False, True), "ua?": (False, False)}
    turns = [
        (n, turn, roles[code], "")
        for n, role_codes in enumerate(expected)
        for turn, code in enumerate(role_codes)
    ]
    rendered = chat.render_conversations(
        chat.format_segments(
            make_df(spark, turns, TURNS_SCHEMA), stretch_turns=stretch_turns
        )
    )
    assert [
        (row.valid, row.complete) for row in rendered.orderBy("conv_id").collect()
    ] == list(expected.values())


@pytest.mark.parametrize(
    "fault",
    [
        {"turn_end": "##"},
        {"turn_start": ""},
        {"reserved": ["1"]},
        {"trained_parts": ["x"]},
    ],
)
def test_rejects_ambiguous_templates(fault):
    with pytest.raises(ValueError):
        chat.ChatTemplate(**fault)
