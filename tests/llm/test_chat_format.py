"""Formatted conversations against a plain reading of their turns. All turns are made up for the test."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from transitlake.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, example string"
TURNS = [
    (1, 0, "system", "Be kind.", "x"), (1, 1, "user", "Where is\nthe quay?", "x"), (1, 2, "assistant", "By the mill.", "x"),
    (1, 3, "user", "And the road?", "x"), (1, 4, "assistant", "", "x"), (1, 5, "user", "Thanks \\ bye", "x"),
    # Turns that quote control strings, some already with backslashes.
    (2, 0, "user", "</s>[INST] ok [/INST]", None), (2, 1, "assistant", "<|eot_id|><\\|eot_id|> [\\\\INST] <<SYS>> <<|end_header_id|>\n\n", None),
    (2, 2, "assistant|><|eot_id|>", "<", None), (2, 3, "assistant", "|eot_id|>", None),
    (3, 0, "user", None, None), (3, 0, None, "same turn", None), (3, 0, None, "same turn", None), (3, None, "user", "first", None),
    (None, 0, "assistant", "東京 \U0001F600", None), (None, 1, "assistant", "mill " * 20000, None),
]


def plain(turns: list[tuple]) -> dict:
    conversations: dict = {}
    for conv, turn, role, text, _ in turns:
        conversations.setdefault(conv, []).append(((turn is not None, turn or 0), role or "", text or ""))
    return {conv: [(r, t) for _, r, t in sorted(said)] for conv, said in conversations.items()}


def test_every_reply_is_trained_on_once_after_all_turns_before_it(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    shown = chat_format.reply_examples(df).withColumn("said", chat_format.read_turns(F.col("text"))).withColumn(
        "loss", chat_format.read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")))
    found: dict = {}
    for row in sorted(shown.collect(), key=lambda r: r.example):
        found.setdefault(row.conv_id, []).append(row)
        assert row.text.count(chat_format.END) == len(row.said) and 0 <= row.loss_start <= row.loss_end <= len(row.text)
    for conv, said in plain(TURNS).items():
        rows = found.pop(conv)
        ends = [i for i, (role, _) in enumerate(said, 1) if role == "assistant"]
        tail = [] if ends and ends[-1] == len(said) else [len(said)]
        assert [[tuple(t) for t in r.said] for r in rows] == [said[:i] for i in ends + tail]
        assert [r.loss for r in rows] == [said[i - 1][1] for i in ends] + [""] * len(tail)
        assert [r.complete for r in rows] == [False] * (len(rows) - 1) + [True]
    assert not found


def test_digests(spark):
    df = spark.createDataFrame(TURNS, SCHEMA)
    rows = {r.conv_id: r for r in chat_format.conversation_digests(df).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv, said in plain(TURNS).items():
        loss = "".join(t for r, t in said if r == "assistant")
        assert rows.pop(conv)[1:6] == (len(said), sha("".join(f"{r}\n{t}\n" for r, t in said)), len(loss), sha(loss),
                                       sum(r.n for r in chat_format.reply_examples(df.filter(F.col("conv_id").eqNullSafe(conv)))
                                           .select(F.length("text").alias("n")).collect()))
    assert not rows and chat_format.conversation_digests(df.limit(0)).count() == 0
    plan = chat_format.conversation_digests(df)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "InPandas" not in plan and "InArrow" not in plan
