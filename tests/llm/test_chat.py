"""Formatted conversations read back exactly, whatever their texts hold."""

import hashlib

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sentiforge.llm.chat import ChatFormat, format_conversations, read_back

# made up for the test: parts of control strings in every combination
PARTS = st.lists(st.sampled_from(["<", "\\", "|im_end|>", "<|im_end|>", "<|im_start|>", "<\\|im_sep|>", "[INST]", "[\\/INST]", "a", "\n", "é"]),
                 max_size=8).map("".join)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(PARTS, PARTS), max_size=4))
def test_turns_parse_back(turns):
    chat = ChatFormat()
    shown = [chat.format_turn(*turn) for turn in turns]
    assert chat.parse("".join(x.formatted for x in shown)) == turns
    assert [chat.unescape(x.formatted[x.start:x.end]) for x in shown] == [text for _, text in turns]


def test_only_conflicting_texts_are_escaped():
    chat = ChatFormat()
    assert chat.format_turn("user", "a < b | c \\ d").formatted == "<|im_start|>user<|im_sep|>a < b | c \\ d<|im_end|>"
    formatted = chat.format_turn("user", "</s>[INST] ok [/INST]").formatted  # made up for the test
    assert not any(control in formatted for control in ("</s>", "[INST]", "[/INST]"))


def test_parser_rejects_what_is_not_whole_turns():
    chat = ChatFormat()
    for text in ("a", "<|im_start|>user<|im_sep|>a", "<|im_start|>a<|im_sep|>b<|im_end|>c", "<|im_sep|>a<|im_start|>b<|im_end|>",
                 "<|im_start|>a<|im_sep|></s><|im_end|>"):
        assert chat.parse(text) is None
    assert chat.parse("") == []


def test_ambiguous_formats_are_refused():
    for controls in ({"begin": "<"}, {"body": "<|im_end|>"}, {"end": "|<|end"}, {"reserved": ["<\\s>"]}):
        with pytest.raises(ValueError):
            ChatFormat(**controls)


def test_conversations_read_back(spark):
    # made up for the test
    rows = [(1, 1, "assistant", "Hello\n"), (1, 0, "user", "Hi"), (1, 2, "assistant", "<|im_end|>"), (2, None, "user", "last"),
            (2, 5, None, None), (3, 0, "assistant", ""), (4, 0, "user", "twice"), (4, 0, "user", "twice"), (None, 0, "user", "x"),
            (5, 0, "assistant", "é" * 300_000)]
    turns = spark.createDataFrame([(*row, "extra") for row in rows], "conv_id long, turn long, role string, text string, formatted string")
    found = {row.conv_id: row for row in read_back(format_conversations(turns.repartition(3))).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    first = found[1]
    assert (first.n_turns, first.loss_chars) == (3, 16)
    assert first.turns_sha256 == digest("user\nHi\nassistant\nHello\n\nassistant\n<|im_end|>\n")
    assert first.loss_sha256 == digest("Hello\n<|im_end|>")
    assert first.formatted_chars == 3 * len("<|im_start|><|im_sep|><|im_end|>") + len("userassistantassistant") + len("HiHello\n<\\|im_end|>")
    assert found[2].turns_sha256 == digest("\n\nuser\nlast\n")
    assert (found[3].loss_chars, found[3].loss_sha256) == (0, digest(""))
    assert found[4].turns_sha256 == digest("user\ntwice\n" * 2)
    assert found[5].loss_chars == 300_000


def test_long_conversation_and_empty_table(spark):
    turns = spark.range(30_000).selectExpr("7L AS conv_id", "id AS turn", "IF(id % 2 = 0, 'user', 'assistant') AS role", "string(id) AS text")
    (row,) = read_back(format_conversations(turns)).collect()
    assert row.loss_sha256 == digest("".join(str(i) for i in range(1, 30_000, 2)))
    assert read_back(format_conversations(turns.limit(0))).collect() == []
