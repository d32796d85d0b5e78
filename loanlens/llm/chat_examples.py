"""Turns conversations into training examples, one for every reply of the assistant.

An example is the conversation up to and including one reply, with all turns
marked; only that reply is to be learned. Texts can hold the markers themselves,
or those of other chat formats. They are written so that no tokenizer takes
them for markers, and read back as they were.

Everything here is an expression that Spark runs itself.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings that chat formats and tokenizers give a meaning.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<|startoftext|>", "<s>", "</s>", "<unk>", "[INST]", "[/INST]",
           "<<SYS>>", "<</SYS>>")
REPLY = "assistant"
_OPENING = "([" + re.escape("".join(sorted({control[0] for control in CONTROL}))) + "])"
_REST = "(?=" + "|".join(re.escape(control[1:]) for control in CONTROL) + ")"


def escaped(text: Column) -> Column:
    """A text without control strings: each gets a backslash after its first character, or one more."""
    return F.regexp_replace(text, rf"{_OPENING}(\\*){_REST}", r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, rf"{_OPENING}\\(\\*){_REST}", "$1$2")


def expand_replies(conversations: DataFrame) -> DataFrame:
    """An example for every assistant turn, with all turns before it as context.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row per
    turn. The result has ``conv_id``, the number of the ``example`` in its
    conversation (from 0), its ``text``, and the stretch of it to be learned:
    ``loss_start`` (from 0) and ``loss_chars``, in code points; ``complete`` says
    whether it holds the whole conversation. If a conversation doesn't end with
    a reply, one more example holds all of it, with nothing to be learned (NULL).

    A NULL text or role is empty, an empty reply an example all the same. Rows
    with equal or NULL turns are ordered by turn (NULL first), role and text, and
    repeated rows are turns of their own. Rows without ``conv_id`` form one
    conversation. Other columns are dropped; an empty table gives no examples.
    A conversation must fit in a row, as its last example does.
    """
    turns = F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    marked = F.transform("turns", lambda turn: F.concat(
        F.lit(START), escaped(turn["role"]), F.lit(MIDDLE), escaped(turn["text"]), F.lit(END)))
    ends = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda at: (
        (F.element_at("turns", at)["role"] == REPLY) | (at == F.size("turns"))))
    exploded = (conversations.groupBy("conv_id").agg(turns.alias("turns"))
                .select("conv_id", "turns", marked.alias("marked"), ends.alias("ends"))
                .select("conv_id", "turns", "marked", F.posexplode("ends").alias("example", "end")))
    last = F.element_at("turns", F.col("end"))
    learned = last["role"] == REPLY
    examples = exploded.select(
        "conv_id", "example", F.array_join(F.slice("marked", 1, F.col("end")), "").alias("text"),
        F.when(learned, F.length(escaped(last["text"]))).alias("loss_chars"),
        (F.col("end") == F.size("turns")).alias("complete"))
    start = F.length("text") - len(END) - F.col("loss_chars")
    return examples.select("conv_id", "example", "text", start.alias("loss_start"), "loss_chars", "complete")


def turns_of(text: Column) -> Column:
    """The turns of an example as an array of ``role`` and ``text``."""
    parts = F.split(text, re.escape(START))
    return F.transform(F.slice(parts, 2, F.size(parts)), lambda part: F.struct(
        unescaped(F.substring_index(part, MIDDLE, 1)).alias("role"),
        unescaped(F.replace(F.substring_index(part, MIDDLE, -1), F.lit(END), F.lit(""))).alias("text")))


def learned_text(text: Column, start: Column, chars: Column) -> Column:
    """What an example teaches, as it was in the conversation; NULL for an example without a reply."""
    return unescaped(F.substring(text, start + 1, chars))
