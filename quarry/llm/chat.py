"""Write conversations as training text, and read them back.

A conversation is a row of turns, each `<turn role>text</turn>` and a line break. Turns
of one role that follow each other are merged into one, their texts parted by `<next>`.
A text that spells one of these marks gets a backslash behind the mark's `<`, and one
more if it has some there already, so every text can be read back as it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE, NEXT = "</turn>\n", "<next>"
#: What starts a mark, with any backslashes that a text has there.
MARK = r"<(\\*)(turn |/turn>|next>)"
ESCAPED = r"<\\(\\*)(turn |/turn>|next>)"
#: Characters that would end a role early, and what stands for them.
ROLE_CODES = {"%": "%25", "<": "%3C", ">": "%3E"}


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """One row per conversation of `turns` (conv_id, turn, role, text): conv_id and
    `segments`, an array of (text, learn).

    The segments' texts put together are the formatted conversation; `learn` holds for
    the texts of `learn_role`, which are what a model is to learn. Turns are ordered by
    `turn`, null last, equal ones by role and text; repeated rows are all kept. A null
    role or text is empty. Rows with a null conv_id are one conversation. Other columns
    are ignored. A conversation has to fit into a row, as its output does.
    """
    said = F.struct(
        F.col("turn").isNull().alias("unplaced"), F.col("turn").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(said)).alias("said"))

    def begins(turn: Column, i: Column) -> Column:
        return (i == 0) | (turn["role"] != F.get("said", i - 1)["role"])

    # Where each run of one role begins, and where the last one ends.
    starts = F.filter(F.transform("said", lambda turn, i: F.when(begins(turn, i), i)), lambda i: i.isNotNull())
    merged = ordered.select("conv_id", "said", F.concat(starts, F.array(F.size("said"))).alias("starts")).select(
        "conv_id",
        F.transform(
            F.slice("starts", F.lit(1), F.size("starts") - 1),
            lambda start, i: F.slice("said", start + 1, F.get("starts", i + 1) - start),
        ).alias("runs"),
    )
    return merged.select("conv_id", F.flatten(F.transform("runs", lambda run: _run(run, learn_role))).alias("segments"))


def _run(run: Column, learn_role: str) -> Column:
    """The segments of successive turns of one role."""
    role = run[0]["role"]
    for plain, code in ROLE_CODES.items():
        role = F.replace(role, F.lit(plain), F.lit(code))

    def mark(text: Column) -> Column:
        return F.struct(text.alias("text"), F.lit(False).alias("learn"))

    texts = F.transform(run, lambda turn, i: F.array(
        mark(F.when(i == 0, F.concat(F.lit("<turn "), role, F.lit(">"))).otherwise(F.lit(NEXT))),
        F.struct(_escape(turn["text"]).alias("text"), (turn["role"] == learn_role).alias("learn")),
    ))
    return F.concat(F.flatten(texts), F.array(mark(F.lit(CLOSE))))


def _escape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("<")), F.regexp_replace(text, MARK, r"<\\$1$2")).otherwise(text)


def _unescape(text: Column) -> Column:
    return F.when(F.contains(text, F.lit("<\\")), F.regexp_replace(text, ESCAPED, "<$1$2")).otherwise(text)


def formatted_text(segments: Column) -> Column:
    """The formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learnt_text(segments: Column) -> Column:
    """All texts to be learnt, as they were said, with nothing between them."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learn"]), lambda s: _unescape(s["text"])), "")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation, as they were before merging."""
    runs = F.split(formatted, CLOSE)

    def turns(run: Column) -> Column:
        role = F.substring_index(F.substring(run, 7, 2**31 - 1), ">", 1)
        for plain, code in reversed(ROLE_CODES.items()):
            role = F.replace(role, F.lit(code), F.lit(plain))
        texts = F.split(F.regexp_replace(run, "^<turn [^>]*>", ""), NEXT)
        return F.transform(texts, lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")))

    return F.flatten(F.transform(F.slice(runs, F.lit(1), F.size(runs) - 1), turns))
