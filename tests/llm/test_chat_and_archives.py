"""Chat examples and WARC archives: exact round trips on invented rows."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F
from pageland.llm.chat_format import conversation_digests, escape, reply_examples, unescape

TURNS = "conv_id long, turn long, role string, text string, formatted string"


def test_escaping_is_reversible(spark):
    """Made-up texts with control strings of several chat templates."""
    texts = ["<|turn|>", r"<\|end|>", "</s>[INST] ok [/INST]", r"[\\INST]", "<<SYS>>x<</SYS>>", "<[<s>", r"a\b $1", ""]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("safe", escape(F.col("text")))
    for r in rows.withColumn("back", unescape(rows["safe"])).collect():
        assert r["back"] == r["text"]
        assert not any(mark in r["safe"] for mark in ("<|turn|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_one_example_for_each_reply(spark):
    """A made-up conversation."""
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi"), (1, 2, "assistant", "Hello <|end|>"), (1, 3, "user", "?"), (1, 4, "assistant", None), (1, 5, "user", "Bye")]
    rows += [(2, None, None, None), (3, 0, "user", "a"), (3, 0, "user", "a")]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    examples = {(r["conv_id"], r["example"]): r for r in reply_examples(turns).collect()}
    assert set(examples) == {(1, 0), (1, 1), (1, 2), (2, 0), (3, 0)}
    first = examples[1, 0]
    reply = first["formatted"][first["loss_start"] : first["loss_start"] + first["loss_length"]]
    assert reply == r"Hello <\|end|>" and first["formatted"].endswith(reply + "<|end|>")
    read = {r["conv_id"]: r for r in conversation_digests(reply_examples(turns)).collect()}
    written = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows[:6])
    assert read[1][1:5] == (6, hashlib.sha256(written.encode()).hexdigest(), 13, hashlib.sha256(b"Hello <|end|>").hexdigest())
    assert (read[2]["n_turns"], read[3]["n_turns"], read[3]["loss_chars"]) == (1, 2, 0)
    assert reply_examples(turns.limit(0)).count() == 0
