"""Training examples from conversations: one for every assistant turn.

Each assistant turn becomes an example whose context is all turns before it;
only that reply is trained on.  A turn is written as ``<s>role``, a line feed,
its text and ``</s>``.  Inside roles and texts a backslash is doubled and one
follows every ``<`` and ``[``, so no control string (``</s>``, ``[INST]``) can
come from a text, and the original can always be restored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def escape(text: Column) -> Column:
    for mark, instead in (("\\", "\\\\"), ("<", "<\\"), ("[", "[\\")):
        text = F.replace(text, F.lit(mark), F.lit(instead))
    return text


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("[\\"), F.lit("[")), F.lit("\\\\"), F.lit("\\"))


def _role(role: Column) -> Column:
    # In escaped text a backslash follows every bracket, so "[n" is free for a line feed.
    return F.replace(escape(role), F.lit("\n"), F.lit("[n"))


def expand_replies(conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """``conv_id``, ``example``, ``text``, ``loss_start`` and ``loss_length``.

    ``example`` is the number of turns in the example.  The reply to train on
    lies at ``loss_start`` (code points from 0).  Turns after the last reply
    make one more example without anything to train on, so no turn is lost.
    Turns are ordered by their number, null first, then by role and text; null
    roles and texts count as empty, and equal rows as several turns.  A row
    without a conversation id is a conversation of its own.
    """
    empty = F.lit("")
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), empty).alias("role"), F.coalesce(F.col(text_col), empty).alias("text"))
    rows = conversations.select(F.col(conv_col).alias("conv_id"), turn.alias("turn"))
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    grouped = grouped.unionByName(rows.where("conv_id is null").select("conv_id", F.array("turn").alias("turns")))
    written = F.transform("turns", lambda t: F.concat(F.lit("<s>"), _role(t["role"]), F.lit("\n"), escape(t["text"]), F.lit("</s>")))
    count = F.size("turns")
    ends = F.filter(F.sequence(F.lit(1), count), lambda i: (F.element_at("turns", i)["role"] == trained_role) | (i == F.size("turns")))
    examples = grouped.select("conv_id", "turns", written.alias("written"), ends.alias("ends")).select("conv_id", "turns", "written", F.explode("ends").alias("example"))
    last = F.element_at("turns", F.col("example"))
    size = F.when(last["role"] == trained_role, F.length(escape(last["text"]))).otherwise(0)
    text = F.array_join(F.slice("written", 1, F.col("example")), "")
    return examples.select("conv_id", "example", text.alias("text"), size.alias("loss_length")).select(
        "conv_id", "example", "text", F.when(F.col("loss_length") > 0, F.length("text") - 4 - F.col("loss_length")).otherwise(0).alias("loss_start"), "loss_length"
    )


def read_turns(text: Column) -> Column:
    """The turns of an example, as an array of ``role`` and ``text``."""
    parts = F.split(text, "</s>", -1)
    bodies = F.slice(parts, 1, F.size(parts) - 1)

    def turn(body: Column) -> Column:
        at = F.position(F.lit("\n"), body)
        role = F.replace(body.substr(F.lit(4), at - 4), F.lit("[n"), F.lit("\n"))
        return F.struct(unescape(role).alias("role"), unescape(body.substr(at + 1, F.length(body))).alias("text"))

    return F.transform(bodies, turn)


def digest_examples(examples: DataFrame) -> DataFrame:
    """Per conversation, read back from its examples: turns, the text under the
    loss mask, and the total size."""
    reply = unescape(F.col("text").substr(F.col("loss_start") + 1, F.col("loss_length")))
    full = F.max_by("text", "example")
    # Conversations without an id have one turn and so one example each.
    alone = F.when(F.col("conv_id").isNull(), F.monotonically_increasing_id())
    got = examples.withColumn("alone", alone).groupBy("conv_id", "alone").agg(
        full.alias("full"), F.sort_array(F.collect_list(F.struct("example", reply.alias("reply")))).alias("replies"), F.sum(F.length("text")).alias("formatted_chars")
    )
    turns = read_turns(F.col("full"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("replies.reply", "")
    return got.withColumn("turns", turns).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(trained).cast("bigint").alias("loss_chars"),
        F.sha2(trained, 256).alias("loss_sha256"),
        "formatted_chars",
    )
