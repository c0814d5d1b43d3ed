"""Format conversations as training examples, one for every reply.

Each reply becomes an example of its own: all turns before it are context, and
only the reply's text is trained on. A turn is written as a header with its
role, its text and an end mark. Where a role or text contains a control string
of this or another common chat template, a backslash after its first character
keeps it from being read as one; reading removes the backslash again, so every
text comes back exactly.

Everything here is built from SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, BODY, END = "<|start_header_id|>", "<|end_header_id|>\n\n", "<|eot_id|>"
# What follows the first character of a control string, such as <|eot_id|>, </s>, [/INST] or <<SYS>>.
CONTROL = r"(?=\|[A-Za-z0-9_]+\|>|/?s>|</?SYS>>|/?INST\])"


def escape(text: Column) -> Column:
    """Mark the control strings in a text as plain text; ``unescape`` gives the text back."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2")


def reply_examples(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", reply_role: str = "assistant") -> DataFrame:
    """(conversation, example, text, loss_start, loss_end, complete): one row for every reply.

    ``text`` holds all turns up to the reply; ``loss_start`` and ``loss_end``
    bound the reply's own text within it, counted in characters from 0. Turns
    after the last reply come in a last example with an empty range, so
    ``complete`` marks one example of each conversation that holds all of it.

    Turns are ordered by ``turn`` (null first), then role and text; repeated
    rows stay. Null roles and texts count as empty. Rows without a conversation
    form one together. Other columns are left out.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    said = F.struct(F.col(turn).alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    ordered = turns.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(said)).alias("said"))
    written = lambda t: F.concat(F.lit(HEADER), escape(t["role"]), F.lit(BODY), escape(t["text"]), F.lit(END))
    # The length of each reply as written; null for other turns.
    reply = lambda t: F.when(t["role"] == reply_role, F.length(escape(t["text"])))
    parts = ordered.select(conversation, F.transform("said", written).alias("parts"), F.transform("said", reply).alias("replies"))

    last = F.size("parts")
    places = F.filter(F.sequence(F.lit(1), last), lambda i: F.get("replies", i - 1).isNotNull() | (i == last))
    each = parts.select(conversation, "parts", "replies", F.posexplode(places).alias("example", "place"))
    shown = each.select(
        conversation, (F.col("example") + 1).alias("example"),
        F.array_join(F.slice("parts", F.lit(1), F.col("place")), "").alias("text"),
        F.get("replies", F.col("place") - 1).alias("reply"), (F.col("place") == last).alias("complete"))
    loss_end = F.length("text") - F.when(F.col("reply").isNull(), 0).otherwise(len(END))
    return shown.select(conversation, "example", "text", (loss_end - F.coalesce("reply", F.lit(0))).alias("loss_start"),
                        loss_end.alias("loss_end"), "complete")


def read_turns(text: Column) -> Column:
    """The turns of an example as an array of (role, text)."""
    quoted = lambda mark: rf"\Q{mark}\E"

    def turn(part: Column) -> Column:
        pair = F.split(part, quoted(BODY), 2)
        body = F.get(pair, F.lit(1))
        return F.struct(unescape(F.get(pair, F.lit(0))).alias("role"),
                        unescape(F.left(body, F.length(body) - len(END))).alias("text"))

    return F.transform(F.slice(F.split(text, quoted(HEADER)), 2, 1 << 30), turn)


def read_loss(text: Column, start: Column, end: Column) -> Column:
    """The text of an example that is trained on, as it was said."""
    return unescape(F.substring(text, start + 1, end - start))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and report, from the examples alone, what each one holds.

    Per conversation: n_turns and turns_sha256 (role, line break, text, line
    break of every turn), loss_chars and loss_sha256 (all text trained on, in
    order) and formatted_chars (the length of all its examples).
    """
    examples = reply_examples(turns)
    said = F.when(F.col("complete"), read_turns(F.col("text")))
    read = examples.select(
        "conv_id", "example", F.length("text").alias("chars"), said.alias("said"),
        read_loss(F.col("text"), F.col("loss_start"), F.col("loss_end")).alias("loss"))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    short = read.select("conv_id", "example", "chars", "loss", F.size("said").alias("n_turns"),
                        F.sha2(F.array_join(F.transform("said", line), ""), 256).alias("turns_sha256"))
    replies = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("example", "loss"))), lambda r: r["loss"]), "")
    return (short.groupBy("conv_id")
            .agg(F.max("n_turns").cast("long").alias("n_turns"), F.max("turns_sha256").alias("turns_sha256"),
                 replies.alias("loss"), F.sum("chars").alias("formatted_chars"))
            .select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
                    F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars"))
