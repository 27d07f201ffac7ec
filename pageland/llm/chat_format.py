"""Turn conversations into training examples, one for every assistant reply.

A turn is written as ``<|turn|>role<|text|>text<|end|>``. Texts and roles may hold these marks,
or those of other chat templates; a backslash after the first character then breaks them up.
Where backslashes stand there already, one is added, so that reading back restores every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# The rest of a control string after its first character: <|name|>, <s>, </s>, [INST], [/INST],
# <<SYS>> and <</SYS>>.
REST = r"\|[A-Za-z_]+\|>|/?s>|</?SYS>>|/?INST\]"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(?=\\*(?:{REST}))", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(?=\\*(?:{REST}))", "$1")


def reply_examples(turns: DataFrame) -> DataFrame:
    """One example for each assistant turn, with all turns before it as context.

    turns has conv_id, turn, role and text. Returns conv_id, example (from 0), formatted and
    the mask of what is trained: loss_start (characters before the reply) and loss_length. Only
    the reply is trained, not its marks. Turns after the last reply form one more example
    without a trained part, so that no turn is lost.

    Turns are put in the order of turn, null first, then of role and text. Null text or role
    counts as empty. Repeated rows are repeated turns. Other columns are ignored. A
    conversation is bounded by what a model reads at once, and its examples grow with the
    square of its turns, as each repeats its context.
    """
    blank = lambda name: F.coalesce(F.col(name), F.lit(""))
    row = F.struct("turn", blank("role").alias("role"), blank("text").alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    marked = ordered.select(
        "conv_id",
        F.transform(
            "turns",
            lambda t: F.struct(
                (t["role"] == "assistant").alias("reply"),
                F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("turns"),
    )
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: F.get("turns", i - 1)["reply"] | (i == count))
    examples = marked.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    last = F.get("turns", F.col("end") - 1)
    before = F.transform(F.slice("turns", 1, F.col("end") - 1), lambda t: F.concat(t["head"], t["body"], F.lit(END)))
    context = F.concat(F.array_join(before, ""), last["head"])
    return examples.select(
        "conv_id",
        "example",
        context.alias("context"),
        last.alias("last"),
    ).select(
        "conv_id",
        "example",
        F.concat("context", "last.body", F.lit(END)).alias("formatted"),
        F.length("context").cast("long").alias("loss_start"),
        F.when(F.col("last.reply"), F.length("last.body")).otherwise(0).cast("long").alias("loss_length"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example as an array of role and text."""
    parts = F.split(formatted, r"<\|turn\|>")
    return F.transform(
        F.slice(parts, 2, F.size(parts)),
        lambda turn: F.struct(
            unescape(F.substring_index(turn, TEXT, 1)).alias("role"),
            unescape(F.regexp_replace(F.regexp_replace(turn, r"\A(?s:.*?)<\|text\|>", ""), r"<\|end\|>\z", "")).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What the examples of each conversation hold, read back from their formatted text.

    Returns conv_id, n_turns, turns_sha256 (role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (all trained text in order, unescaped) and formatted_chars.
    """
    trained = F.expr("substring(formatted, cast(loss_start as int) + 1, cast(loss_length as int))")
    held = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "example").alias("longest"),
        F.sort_array(F.collect_list(F.struct("example", unescape(trained).alias("text")))).alias("trained"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )
    read = held.select("conv_id", "formatted_chars", read_turns(F.col("longest")).alias("turns"), F.array_join("trained.text", "").alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"),
    )
