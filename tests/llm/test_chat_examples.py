"""Training examples of conversations: one per reply, read back as they were."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanlens.llm.chat_examples import CONTROL, END, MIDDLE, START, escaped, expand_replies, turns_of, unescaped
from loanlens.llm.jobs import conversation_digests

SCHEMA = "conv_id bigint, turn bigint, role string, text string, example string"


def _conversations(spark, rows):
    return spark.createDataFrame([(*row, "own") for row in rows], SCHEMA)


def test_every_reply_is_an_example_with_all_turns_before_it(spark):
    # Made-up chat turns, out of order.
    rows = [(1, 3, "assistant", "four"), (1, 0, "system", "one"), (1, 1, "user", "two"), (1, 2, "assistant", "three"),
            (2, 0, "user", "alone")]
    found = {(row["conv_id"], row["example"]): row for row in expand_replies(_conversations(spark, rows)).collect()}

    def marked(*turns):
        return "".join(f"{START}{role}{MIDDLE}{text}{END}" for role, text in turns)

    turns = [("system", "one"), ("user", "two"), ("assistant", "three"), ("assistant", "four")]
    assert set(found) == {(1, 0), (1, 1), (2, 0)}
    first, second, alone = found[1, 0], found[1, 1], found[2, 0]
    assert (first["text"], second["text"]) == (marked(*turns[:3]), marked(*turns))
    for row, reply in ((first, "three"), (second, "four")):
        assert row["text"][row["loss_start"]:row["loss_start"] + row["loss_chars"]] == reply
    assert (alone["text"], alone["loss_start"], alone["loss_chars"]) == (marked(("user", "alone")), None, None)
    assert [row["complete"] for row in (first, second, alone)] == [False, True, True]


def test_control_strings_in_texts_are_no_markers(spark):
    # Made-up texts of control strings, some written as if escaped already.
    texts = [*CONTROL, "".join(CONTROL), *(control[0] + "\\" * 3 + control[1:] for control in CONTROL),
             "<<|im_end|>", "<\\<s>", "\\", "a < b [x] <|", "é<|im_end|>\n$1\\1"]
    frame = spark.createDataFrame([(text,) for text in texts], "text string")
    for row in frame.select("text", escaped(F.col("text")).alias("written")).withColumn(
            "read", unescaped(F.col("written"))).collect():
        assert row["read"] == row["text"]
        assert not any(control in row["written"] for control in CONTROL)
    rows = [(1, at, "assistant" if at % 2 else text, text) for at, text in enumerate(texts)]
    whole = expand_replies(_conversations(spark, rows)).where("complete").select(turns_of(F.col("text")).alias("turns"))
    assert [(turn["role"], turn["text"]) for turn in whole.first()["turns"]] == [row[2:] for row in rows]


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 5, "assistant", None), (1, 5, "assistant", None), (None, 0, "user", "x" * 200_000)]
    found = {row["conv_id"]: row for row in conversation_digests(_conversations(spark, rows)).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"]) == (3, 0)
    assert (found[None]["n_turns"], found[None]["loss_chars"]) == (1, 0)
    assert conversation_digests(_conversations(spark, [])).collect() == []
