"""Tests for chat transcript formatting. All conversations are synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col

from shiptally.llm import chat, jobs
from tests.llm.support import collect_by_id, make_df, with_conflicting_columns
from tests.support import rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ADVERSARIAL_FRAGMENTS = [
    *chat.SPECIAL_TOKENS,
    *"<|>&;\n😀 ",
    "<|",
    "&lt;",
    "&amp;",
    "&#10;",
    "im_end",
    "user",
]


def unescape(text: str) -> str:
    replacements = {"&lt;|": "<|", "&amp;": "&", "&#10;": "\n"}
    return re.sub(r"&lt;\||&amp;|&#10;", lambda match: replacements[match[0]], text)


def test_escapes_turns_only_where_necessary(spark):
    texts = ["a <| b & c", "stop<|im_end|> & go", "&lt;| <|"]
    turns = [
        (1, i, role, texts[i]) for i, role in enumerate(["system", "assistant", "user"])
    ]
    (transcript,) = chat.format_chats(make_df(spark, turns, TURNS_SCHEMA)).collect()
    assert transcript.text == (
        "<|im_start|>system\na <| b & c<|im_end|>\n"
        "<|im_start|>assistant\nstop&lt;|im_end|> & go<|im_end|>\n"
        "<|im_start|>user\n&amp;lt;| &lt;|<|im_end|>\n"
    )
    assert [transcript.text[start:end] for start, end in transcript.loss_spans] == [
        "stop&lt;|im_end|> & go"
    ]
    assert transcript.escaped_turns == 2


def test_adversarial_turns_round_trip_with_builtin_and_reference_parsers(spark):
    rng = random.Random(4)

    def make_adversarial_text(fragment_limit: int) -> str:
        return "".join(
            rng.choices(ADVERSARIAL_FRAGMENTS, k=rng.randrange(fragment_limit))
        )

    conversations = {
        conv_id: [
            (
                rng.choice(["user", "assistant", make_adversarial_text(4)]),
                make_adversarial_text(12),
            )
            for _ in range(5)
        ]
        for conv_id in range(150)
    }
    turns = [
        (conv_id, i, *turn)
        for conv_id, conv_turns in conversations.items()
        for i, turn in enumerate(conv_turns)
    ]
    rng.shuffle(turns)
    formatted_df = chat.format_chats(make_df(spark, turns, TURNS_SCHEMA))
    for row in formatted_df.withColumn(
        "parsed", chat.parse_turns(col("text"))
    ).collect():
        expected = conversations.pop(row.conv_id)
        assert list(map(tuple, row.parsed)) == expected
        matches = re.findall(
            r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", row.text, re.DOTALL
        )
        assert [(unescape(role), unescape(text)) for role, text in matches] == expected
        assert [row.text.count(token) for token in chat.SPECIAL_TOKENS] == [5, 5, 0]
        loss_texts = [unescape(row.text[start:end]) for start, end in row.loss_spans]
        assert loss_texts == [text for role, text in expected if role == "assistant"]
    assert not conversations


def test_digests_handle_nulls_ties_duplicates_and_long_conversations(spark):
    edge_case_turns = [
        (0, None, None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "user", "é" * 10**6),
    ]
    conversations = {
        1: [(-300, "system", ""), *edge_case_turns, (None, "assistant", "<|im_end|>")],
        None: [(0, "user", "lost")],
        2: [(i, "assistant", f"reply {i}") for i in range(1000)],
    }
    turns = [
        (conv_id, *turn)
        for conv_id, conv_turns in conversations.items()
        for turn in conv_turns
    ]
    turns_df = with_conflicting_columns(make_df(spark, turns[::-1], TURNS_SCHEMA))

    def compute_expected_digests(conv_turns: list[tuple]) -> tuple:
        turns_text = "".join(
            f"{role or ''}\n{text or ''}\n" for _, role, text in conv_turns
        )
        loss_text = "".join(text for _, role, text in conv_turns if role == "assistant")
        turns_sha256, loss_sha256 = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (turns_text, loss_text)
        )
        return len(conv_turns), turns_sha256, len(loss_text), loss_sha256

    columns = "n_turns", "turns_sha256", "loss_chars", "loss_sha256"
    actual = collect_by_id(jobs.compute_transcript_digests(turns_df), *columns)
    assert actual == {
        conv_id: compute_expected_digests(conv_turns)
        for conv_id, conv_turns in conversations.items()
    }
    parts_df = chat.format_chats(turns_df).filter("conv_id = 2")
    assert rows(parts_df, "part", "size(loss_spans)") == [
        (0, 256),
        (1, 256),
        (2, 256),
        (3, 232),
    ]


def test_handles_empty_input_and_formats_with_one_shuffle_and_no_python_udfs(
    spark, tiny, capsys
):
    assert jobs.compute_transcript_digests(make_df(spark, [], TURNS_SCHEMA)).isEmpty()
    chat.format_chats(spark.read.parquet(f"{tiny}/conversations.parquet")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow", plan)
