"""Conversations as training examples: every reply is learned from all that came before it.

Turns are marked by control strings.  The same strings inside a text are escaped, so
formatted text always reads back as it was.  An example is a prefix of its
conversation that ends with a reply of the assistant, and only that reply is
trained on.  Prefixes overlap, so all examples of a conversation together grow with the
square of its length.  They are made one at a time, from turns that are moved once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.storage import bound_batches

START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
TRAINED_ROLE = "assistant"

_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(BODY)}(.*?){re.escape(END)}", re.DOTALL)
_DIGESTS = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escaped(text: Column) -> Column:
    """``text`` without control strings: each ``<|``, however many backslashes part its signs, gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: str) -> str:
    """The text that ``escaped`` was given."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def format_turns(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """All conversations as marked text, written out anew for each reply of the assistant.

    Returns:
        One row per reply: the id as given; ``example``, a number from 1; ``text``, the conversation up to the end of the
        reply; ``start``, how many of its characters the example before it holds too; ``loss_start`` and ``loss_end``, the
        range of characters that is trained on.  A conversation that does not end with a reply has one more row with all of
        its text, where ``example`` and the range are null.

    Null roles and texts count as empty.  Turns without a number come last; those with one number, repeated rows
    included, all stay, in an order that depends on their content alone.  Rows with a null id are one conversation.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    turns = rows.select(F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), role.alias("role"), escaped(text).alias("body"))
    turns = turns.withColumn("formatted", F.concat(F.lit(START), escaped(F.col("role")), F.lit(BODY), "body", F.lit(END)))
    turns = turns.withColumn("content", F.xxhash64("formatted"))
    trained = F.col("role") == TRAINED_ROLE
    ordered = Window.partitionBy("id").orderBy(F.col("turn").asc_nulls_last(), "content")
    so_far, before = (ordered.rowsBetween(Window.unboundedPreceding, last) for last in (Window.currentRow, -1))
    turns = turns.withColumn("end", F.sum(F.length("formatted")).over(so_far))
    turns = turns.select(
        "*",
        F.collect_list("formatted").over(so_far).alias("prefix"),
        F.count_if(trained).over(so_far).alias("replies"),
        F.coalesce(F.max(F.when(trained, F.col("end"))).over(before), F.lit(0)).alias("start"),
        F.lead("role").over(ordered).isNull().alias("last"),
    )
    loss_end = F.col("end") - len(END)
    return turns.where(trained | F.col("last")).select(
        F.col("id").alias(id_col),
        F.when(trained, F.col("replies")).alias("example"),
        F.array_join("prefix", "").alias("text"),
        "start",
        F.when(trained, loss_end - F.length("body")).alias("loss_start"),
        F.when(trained, loss_end).alias("loss_end"),
    )


def examples(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """The rows of ``format_turns`` to train on: the id, ``example``, ``text``, ``loss_start`` and ``loss_end``."""
    return turns.where("example is not null").select(id_col, "example", "text", "loss_start", "loss_end")


def read_back(turns: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Fingerprints of the conversations as they read in the texts of ``format_turns``.

    Returns:
        The id; ``n_turns``; ``turns_sha256`` of role, line end, text and line end of each turn; ``loss_chars`` and
        ``loss_sha256`` of all text that is trained on; ``formatted_chars``.

    Of each text, only what the example before it does not hold is read.  A hash needs a conversation's text in order, so one
    task reads it, part by part and without holding more than a batch.
    """
    bound_batches()
    kind = turns.schema[id_col].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None

        def row() -> pa.RecordBatch:
            n, said, loss_chars, loss, chars = state
            values = [n, said.hexdigest(), loss_chars, loss.hexdigest(), chars]
            return pa.RecordBatch.from_arrays([current, *[pa.array([v]) for v in values]], [id_col, *[c.split()[0] for c in _DIGESTS.split(", ")]])

        for batch in batches:
            ids = batch.column(0)
            for i, (formatted, start, loss_start, loss_end) in enumerate(zip(*[c.to_pylist() for c in batch.columns[1:]], strict=True)):
                if state is None or ids[i].as_py() != current[0].as_py():
                    if state is not None:
                        yield row()
                    current, state = ids.slice(i, 1), [0, sha256(), 0, sha256(), 0]
                for role, text in _TURN.findall(formatted):
                    state[0] += 1
                    state[1].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                if loss_start is not None:
                    learned = unescaped(formatted[loss_start - start : loss_end - start])
                    state[2] += len(learned)
                    state[3].update(learned.encode())
                state[4] += len(formatted)
        if state is not None:
            yield row()

    added = F.substr("text", (F.col("start") + 1).cast("int")).alias("formatted")
    parts = turns.select(id_col, added, "start", "loss_start", "loss_end")
    return parts.repartition(id_col).sortWithinPartitions(id_col, "start").mapInArrow(digest, f"`{id_col}` {kind}, {_DIGESTS}")
