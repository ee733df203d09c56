"""Round-trip tests for chat formatting. All turns and attachments are synthetic."""

import hashlib
import random

from pyspark.sql import functions as F

from tabflow.llm import chat
from tabflow.llm.queries import chat_digests
from tests.helpers import get_physical_plan, collect_sorted_rows, make_df
from tests.llm.corpora import add_conflicting_columns

TEXT_TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
TURNS_SCHEMA = f"conv_id long, turn long, role string, parts array<{chat.PART_TYPE}>"


def format_turn_rows(spark, rows, **options):
    turns_df = add_conflicting_columns(
        make_df(spark, TEXT_TURNS_SCHEMA, rows)
    ).withColumn("parts", chat.text_to_parts(F.col("text")))
    return chat.format_conversations(turns_df, **options)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_text_and_roles_round_trip_and_loss_mask_covers_only_assistant_turns(spark):
    rng = random.Random(9)
    fragments = [
        *chat.CONTROL_STRINGS,
        "[\\INST]",
        "<\\\\/s>",
        "\\",
        "[",
        "<",
        "]",
        "INST]",
        "/s>",
    ]
    fragments += ["$1", "\n", " ", "😀", "a"]
    roles = ["user", "assistant", "assistant", "system", "tool", "", "a]b[INST] +%=é"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=rng.randrange(7))))
            for _ in range(rng.randrange(1, 7))
        ]
        for conv_id in range(300)
    }
    conversations[300] = [("assistant", "long [INST] " * 100_000)]
    rows = [
        (conv_id, position, *turn)
        for conv_id, turns in conversations.items()
        for position, turn in enumerate(turns)
    ]
    expected = []
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                sha256("".join(f"{r}\n{t}\n" for r, t in turns)),
                len(loss_text),
                sha256(loss_text),
            )
        )
    digests_df = chat_digests(make_df(spark, TEXT_TURNS_SCHEMA, rows))
    assert collect_sorted_rows(digests_df.drop("formatted_chars")) == expected


def test_extract_loss_text_slices_long_text_by_code_point(spark):
    rng = random.Random(4)
    text = "".join(rng.choices("abé\n😀", k=4096))
    spans = [
        (start, length)
        for start in (0, 1022, 1023, 1024, 2048)
        for length in (1, 2, 1024, 2048)
    ]
    masks = [[{"start": start, "length": length} for start, length in spans], []]
    df = make_df(
        spark,
        "text string, spans array<struct<start: long, length: int>>",
        [(text, mask) for mask in masks],
    )
    expected = "".join(text[start : start + length] for start, length in spans)
    assert collect_sorted_rows(
        df.select(chat.extract_loss_text(F.col("text"), F.col("spans")))
    ) == [("",), (expected,)]


def test_attachments_become_numbered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is <|image_1|> a cat?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "text", "text": "Yes:"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    malformed_parts = [
        {"type": "audio", "seconds": float("nan")},
        None,
        {"type": "smell", "text": "fish"},
    ]
    rows = [
        (1, 0, "user", user_parts),
        (1, 1, "assistant", assistant_parts),
        (1, 2, "user", malformed_parts),
        (1, 3, "user", []),
    ]
    result = chat.format_conversations(
        make_df(spark, TURNS_SCHEMA, [*rows, (1, 4, "assistant", None)])
    ).first()
    assert result.text == (
        "[INST]<|image_1|>\nIs <\\|image_1|> a cat?\n<|audio_2|>[/INST][RESP]Yes:\n<|document_3|></s>"
        "[INST]<|audio_4|>\n\nfish[/INST][INST][/INST][RESP]</s>"
    )
    token_counts = [(item.uri, item.tokens) for item in result.attachments]
    assert token_counts == [
        ("cat.png", 3),
        ("purr.wav", 38),
        ("cats.pdf", 1536),
        (None, 256),
    ]
    assert all(
        result.text.startswith(f"<|{item.kind}_{item.number}|>", item.start)
        for item in result.attachments
    )
    assert [
        result.text[start : start + length] for start, length in result.loss_spans
    ] == ["Yes:"]
    assert (result.n_turns, result.attachment_tokens) == (5, 1833)


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(spark):
    rows = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, 0, None, None),
    ]
    actual = dict(
        collect_sorted_rows(
            format_turn_rows(
                spark, [*rows, (None, 0, "system", "")], turns_per_row=None
            ),
            "conv_id",
            "text",
        )
    )
    assert actual == {
        1: "[ROLE=][/ROLE][INST]a[/INST][INST]a[/INST][INST]b[/INST][INST]z[/INST]",
        None: "[SYS][/SYS]",
    }


def test_long_conversation_is_split_into_segments(spark):
    rows = [(1, turn, "user", str(turn)) for turn in range(25)]
    segments = collect_sorted_rows(
        format_turn_rows(spark, rows, turns_per_row=10), "segment", "n_turns", "text"
    )
    assert [count for _, count, _ in segments] == [10, 10, 5]
    assert (
        "".join(text for *_, text in segments)
        == format_turn_rows(spark, rows).first().text
    )


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark, small_folder):
    plan = get_physical_plan(
        chat_digests(spark.read.parquet(f"{small_folder}/conversations.parquet"))
    )
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    assert format_turn_rows(spark, []).count() == 0
