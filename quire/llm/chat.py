"""Reply trees formatted as conversations for training.

A reply names the message it answers, so the messages of a conversation form a
tree. Every path from the first message to one without a reply is a conversation
of its own. Self-joins double the distance between messages each time; by these steps
the paths are enumerated from their last messages up. They are ranked by the mean score of their messages, and the best ones are
written as text with a mark at the start and end of each turn.

A message may hold the marks itself. ``escape`` makes such text harmless and
``unescape`` restores it exactly, so a reader of the output finds the turns and the
loss mask (the assistants' words) without doubt.

Everything runs as DataFrame expressions.

Defined cases: messages with a null conv_id are one conversation; a null text or role is an empty one, a null score 0; a message whose parent does not exist starts a tree; messages that form a
ring belong to no path; equal paths are ranked by the ids of their messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.functions.materialize import materialize

START, END = "<|im_start|>", "<|im_end|>"
#: Stands before a mark's bar inside a text, and is doubled where a text has it already.
ESCAPE = "\\"


def escape(text: Column) -> Column:
    """Text in which neither mark can occur."""
    doubled = F.replace(text, F.lit(ESCAPE), F.lit(ESCAPE + ESCAPE))
    return F.replace(doubled, F.lit("<|"), F.lit(f"<{ESCAPE}p"))


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    # Between doubled signs, a single one always starts an escape.
    parts = F.split(text, r"\\\\")
    plain = F.transform(parts, lambda part: F.replace(F.replace(part, F.lit(ESCAPE + "p"), F.lit("|")), F.lit(ESCAPE + "n"), F.lit("\n")))
    return F.array_join(plain, ESCAPE)


def escape_role(role: Column) -> Column:
    """A role on one line."""
    return F.replace(escape(role), F.lit("\n"), F.lit(ESCAPE + "n"))


def reply_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, leaf, path): the messages from the root to each message without a reply.

    ``messages`` has conv_id, message_id, parent_id (null at a root), role, text and
    score; ids are unique within a conversation.
    """
    turn = F.struct(
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score")
    )
    # Within a struct, null equals null, so joins keep messages without a conv_id.
    nodes = messages.select(F.struct("conv_id").alias("conv_id"), "message_id", "parent_id", turn.alias("turn"))
    parents = nodes.select("conv_id", F.col("message_id").alias("parent_id")).distinct()
    known = parents.withColumn("_known", F.lit(True))
    linked = nodes.select("conv_id", "message_id", "parent_id").join(known, ["conv_id", "parent_id"], "left")
    step = materialize(linked.select("conv_id", "message_id", F.when(F.col("_known"), F.col("parent_id")).alias("above")), "reply-steps")
    answered = step.where("above IS NOT NULL").select("conv_id", F.col("above").alias("message_id")).distinct()
    # steps[k] leads from a message to the one 2**k above it, if there is one.
    steps = [step.where("above IS NOT NULL")]
    # A path that has not ended after as many steps as there are messages runs in a ring.
    longest = step.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** (len(steps) - 1) < longest and not steps[-1].isEmpty():
        further = steps[-1].select("conv_id", F.col("message_id").alias("above"), F.col("above").alias("_next"))
        doubled = steps[-1].join(further, ["conv_id", "above"]).select("conv_id", "message_id", F.col("_next").alias("above"))
        steps.append(materialize(doubled, "reply-steps"))
    endless = steps.pop().select("conv_id", "message_id")
    leaves = step.join(answered, ["conv_id", "message_id"], "left_anti").join(endless, ["conv_id", "message_id"], "left_anti")
    placed = leaves.select("conv_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).alias("place"))
    # Each step, longest first, takes all messages found so far further up, so every message of a path is found once.
    for k in reversed(range(len(steps))):
        placed = placed.join(steps[k], ["conv_id", "message_id"], "left")
        found = F.array(F.struct("message_id", "place"), F.struct(F.col("above").alias("message_id"), (F.col("place") - 2**k).alias("place")))
        placed = placed.select("conv_id", "leaf", F.inline(found)).where("message_id IS NOT NULL")
    full = placed.join(nodes.select("conv_id", "message_id", "turn"), ["conv_id", "message_id"])
    return full.groupBy("conv_id", "leaf").agg(F.sort_array(F.collect_list(F.struct("place", "message_id", "turn"))).alias("path")).select("conv_id.conv_id", "leaf", "path")


def format_turns(path: Column) -> Column:
    """One text with all turns between marks."""
    written = F.transform(path, lambda p: F.concat(F.lit(START), escape_role(p["turn"]["role"]), F.lit("\n"), escape(p["turn"]["text"]), F.lit(END + "\n")))
    return F.array_join(written, "")


def format_conversations(messages: DataFrame, best: int | None = 1) -> DataFrame:
    """(conv_id, rank, score, formatted) of the ``best`` paths of each conversation, or of all."""
    scored = reply_paths(messages).withColumn("score", F.aggregate("path", F.lit(0.0), lambda total, p: total + p["turn"]["score"]) / F.size("path"))
    order = Window.partitionBy("conv_id").orderBy(F.desc("score"), F.transform("path", lambda p: p["message_id"]))
    ranked = scored.withColumn("rank", F.row_number().over(order))
    ranked = ranked if best is None else ranked.where(F.col("rank") <= best)
    return ranked.select("conv_id", "rank", "score", format_turns(F.col("path")).alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    written = F.filter(F.split(formatted, r"<\|im_start\|>"), lambda turn: turn != "")

    def parse(turn: Column) -> Column:
        body = F.substring(turn, F.lit(1), F.length(turn) - len(END + "\n"))
        break_at = F.locate("\n", body)
        return F.struct(unescape(F.substring(body, F.lit(1), break_at - 1)).alias("role"), unescape(F.substring(body, break_at + 1, F.length(body))).alias("text"))

    return F.transform(written, parse)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and checksums of formatted conversations, read back from their text.

    The loss mask covers the texts of the assistant's turns.
    """
    turns = formatted.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("_turns"))
    learned = F.array_join(F.transform(F.filter("_turns", lambda t: t["role"] == "assistant"), lambda t: t["text"]), "")
    everything = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.withColumn("_learned", learned).select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length("_learned").cast("long").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
