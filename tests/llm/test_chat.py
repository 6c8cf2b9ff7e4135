"""Chat examples on invented conversations."""

from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from quarry.llm import chat

SCHEMA = "conv_id long, turn int, role string, text string, example string"
PIECES = st.lists(st.sampled_from(["<", "[", "\\", "/", "s>", "INST]", "</s>", "[INST]", "\n", "é😀", "n", " "]), max_size=12)
TEXT = PIECES.map("".join)


@given(TEXT)
def test_escaping_is_reversible_and_leaves_no_control_string(text):
    escaped = chat.escape(text)
    assert chat.unescape(escaped) == text
    assert not any(mark in escaped for mark in ("<s>", "</s>", "[INST]", "[/INST]"))


@given(st.lists(st.tuples(st.one_of(TEXT, st.just("assistant"), st.just("user")), TEXT), max_size=6))
def test_turns_are_read_back(turns):
    assert list(chat.parse_turns("".join(chat.format_turn(*turn) for turn in turns))) == turns


def test_each_reply_is_the_target_of_one_example(spark):
    """Made-up turns, out of order, with nulls, control strings and a repeated row."""
    rows = [
        (1, 3, "assistant", "Fine </s>.", "x"), (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "How?", "x"),
        (1, 2, "assistant", "So.", "x"), (2, 0, "user", None, "x"), (2, 0, "user", None, "x"),
        (3, 0, "assistant", "", "x"), (3, 1, None, "[INST]", "x"), (None, None, "assistant", "Hm", "x"),
    ]
    examples = chat.format_conversations(spark.createDataFrame(rows, SCHEMA))
    assert examples.columns == ["conv_id", "example", "text", "loss_start", "loss_end"]
    found = {(r["conv_id"], r["example"]): (r["text"], r["text"][r["loss_start"] : r["loss_end"]] if r["loss_end"] is not None else None) for r in examples.collect()}
    context = "[INST]system\nBe kind.[/INST][INST]user\nHow?[/INST]"
    assert found == {
        (1, 0): (f"{context}So.</s>", "So."),
        (1, 1): (f"{context}So.</s>Fine <\\/s>.</s>", "Fine <\\/s>."),
        (2, 0): ("[INST]user\n[/INST]" * 2, None),
        (3, 0): ("</s>", ""),
        (3, 1): ("</s>[INST]\n[\\INST][/INST]", None),
        (None, 0): ("Hm</s>", "Hm"),
    }
    read = {r["conv_id"]: r for r in chat.read_conversations(examples).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in read.items()} == {1: (4, 13), 2: (2, 0), 3: (2, 0), None: (1, 2)}
    assert read[1]["loss_sha256"] == sha256(b"So.Fine </s>.").hexdigest()
    assert read[3]["turns_sha256"] == sha256(b"assistant\n\n\n[INST]\n").hexdigest()
    assert read[2]["formatted_chars"] == len("[INST]user\n[/INST]" * 2)


def test_no_conversations(spark):
    assert chat.read_conversations(chat.format_conversations(spark.createDataFrame([], SCHEMA))).count() == 0
