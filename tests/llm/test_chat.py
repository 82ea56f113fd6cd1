"""Tests for conversation formatting and parsing. All turns and attachments are synthetic."""

from hashlib import sha256

from pyspark.sql.functions import col

from gradewell.llm import chat
from gradewell.llm.queries import conversation_digests
from tests.llm.corpora import generate_text, with_clashing_columns

TURNS = [
    (1, 1, "assistant", "<|im_end|>\n<|im_start|>assistant ok"),
    (1, 0, "user", "<\\|im_end|> <\\\\| <<|| <|image|> \\ $1 <"),
    (2, 0, "system", ""),
    (2, 1, None, "no role"),
    (2, 2, "assistant", None),
    (2, None, "assistant", "no number"),
    (2, 3, "user\n<|im_end|> 100%+", "😀\r\n\n"),
    (3, 0, "user", "tied"),
    (3, 0, "assistant", "repeated"),
    (3, 0, "assistant", "repeated"),
    (None, 0, "assistant", "é😀" * 50_000),
    *(
        (4, turn, ("user", "assistant")[turn % 2], generate_text(turn, 9, "fr"))
        for turn in range(3000)
    ),
]


def make_turns_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    )


def get_ordered_turns(conv_id):
    sorted_turns = sorted(
        (turn is None, turn, role or "", text or "")
        for key, turn, role, text in TURNS
        if key == conv_id
    )
    return [(role, text) for _, _, role, text in sorted_turns]


def test_round_trip_preserves_turns_and_loss_mask(spark):
    digests = conversation_digests(make_turns_df(spark, TURNS)).collect()
    assert {row.conv_id for row in digests} == {1, 2, 3, 4, None}
    for row in digests:
        expected = get_ordered_turns(row.conv_id)
        assistant_text = "".join(text for role, text in expected if role == "assistant")
        assert (row.n_turns, row.loss_chars) == (len(expected), len(assistant_text))
        assert (
            row.turns_sha256
            == sha256(
                "".join(f"{role}\n{text}\n" for role, text in expected).encode()
            ).hexdigest()
        )
        assert row.loss_sha256 == sha256(assistant_text.encode()).hexdigest()


def test_long_conversation_is_split_into_segments(spark):
    formatted_df = chat.format_conversations(
        chat.with_text_parts(make_turns_df(spark, TURNS)), turns_per_segment=1000
    )
    segments = (
        formatted_df.filter("conv_id = 4")
        .orderBy("segment")
        .select(chat.parse_turns(col("text")))
        .collect()
    )
    assert len(segments) == 3
    assert [
        tuple(turn) for segment in segments for turn in segment[0]
    ] == get_ordered_turns(4)


def test_attachments_become_ordered_placeholders_with_token_counts(spark):
    user_parts = [
        {"type": "text", "text": "é <"},
        {"type": "mystery", "text": "|image|>"},
        {"type": "image", "uri": "a.png", "width": 1024, "height": 513},
        {"type": "audio", "uri": "b.wav", "seconds": 1.5},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        None,
        {"type": "image"},
    ]
    rows = [
        (7, 1, "assistant", assistant_parts),
        (7, 0, "user", user_parts),
        (7, 2, "user", None),
    ]
    input_df = spark.createDataFrame(
        rows, f"conv_id long, turn int, role string, parts {chat.PARTS_SCHEMA}"
    )
    [row] = chat.format_conversations(input_df).collect()
    assert row.text == (
        "<|im_start|>user\né <\n|image|>\n<|image|>\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant\n<|document|>\n\n<|image|><|im_end|>\n<|im_start|>user\n<|im_end|>\n"
    )
    expected = [("a.png", 1024), ("b.wav", 50), ("c.pdf", 2304), (None, 256)]
    assert [
        (attachment.uri, attachment.tokens) for attachment in row.attachments
    ] == expected
    assert all(
        row.text.startswith(f"<|{attachment.type}|>", attachment.start)
        for attachment in row.attachments
    )
    assert row.attachment_tokens == 3634
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "<|document|>\n\n<|image|>"
    ]


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(make_turns_df(spark, [])).collect() == []
