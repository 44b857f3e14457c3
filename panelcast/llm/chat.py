"""Chat formatting by prefix-target expansion.

Every assistant turn becomes a training example: all turns before it are the
context, and its reply alone is the target that carries loss. Turns after the
last reply form a closing example without a target, so no turn is lost.

A turn is written as ``<s>role``, a line break, the text and ``</s>``. Where a
text holds a control string itself, a backslash goes after its first
character; one that has backslashes there gets one more. Taking one away from
each gives the text back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<s>", "</s>"
_CONTROL = r"(/?s>|/?INST\])"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*{_CONTROL})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*{_CONTROL})", "$1")


def expand(turns: DataFrame) -> DataFrame:
    """One row per example: conv_id, example (from 1), context, target.

    Turns go by their number (nulls first), then role and text. A null role
    or text counts as empty; a line break in a role becomes a space. A
    conversation is one training context, so its turns are gathered in a row.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("")), r"[\r\n]", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = turns.select("conv_id", turn.alias("t")).groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))
    written = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(OPEN), escaped(t["role"]), F.lit("\n")).alias("head"),
        F.concat(escaped(t["text"]), F.lit(CLOSE)).alias("body"),
        (t["role"] == "assistant").alias("reply"),
    ))
    talks = talks.select("conv_id", written.alias("turns")).withColumn("n", F.size("turns"))
    ends = F.filter(F.sequence(F.lit(1), F.col("n")), lambda i: F.get("turns", i - 1)["reply"] | (i == F.col("n")))
    rows = talks.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.get("turns", F.col("end") - 1)
    before = F.array_join(F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"])), "")
    return rows.select(
        "conv_id", (F.col("example") + 1).alias("example"),
        F.concat(before, last["head"], F.when(last["reply"], "").otherwise(last["body"])).alias("context"),
        F.when(last["reply"], last["body"]).alias("target"),
    )


def read_back(examples: DataFrame) -> DataFrame:
    """Per conversation, from the examples alone: its turns as (role, text),
    the replies under loss in order, and the characters of the longest
    example, which holds the whole conversation."""
    formatted = F.concat("context", F.coalesce("target", F.lit("")))
    reply = F.expr(f"left(target, length(target) - {len(CLOSE)})")
    talks = examples.groupBy("conv_id").agg(
        F.max_by(formatted, "example").alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("target").isNotNull(), F.struct("example", reply.alias("text"))))).alias("replies"),
        F.count("*").alias("n_examples"),
    )
    pieces = F.filter(F.split("formatted", CLOSE), lambda p: p != "")
    turns = F.transform(pieces, lambda p: F.struct(
        unescaped(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), "\n", 1)).alias("role"),
        unescaped(F.substr(p, F.locate("\n", p) + 1)).alias("text"),
    ))
    return talks.select(
        "conv_id", turns.alias("turns"), F.transform("replies", lambda r: unescaped(r["text"])).alias("replies"),
        F.length("formatted").cast("long").alias("formatted_chars"), "n_examples",
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and digest what is read back from the examples."""
    talks = read_back(expand(turns)).withColumn("loss", F.array_join("replies", ""))
    return talks.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_examples",
    )
