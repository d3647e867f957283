"""Chat transcripts from event logs.

A chat service logs events: streamed pieces of a message, edits that replace it, and
regenerations that start it again. Folding a message's events in order gives its final
text; the messages of a conversation, rendered with turn markers, are a training
example, and the parts an assistant wrote are the ones the loss is computed on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START = "<|im_start|>"
END = "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Keep control strings in a text from acting as markers: ``<|`` becomes ``<\\|``.

    Every ``<``, backslashes, ``|`` gets one more backslash, so ``unescape`` restores any text.
    """
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _role(role: Column) -> Column:
    """A role on one line: backslashes and line breaks are written as two characters."""
    return escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\b")), F.lit("\n"), F.lit("\\n")))


def _plain_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("\\n"), F.lit("\n")), F.lit("\\b"), F.lit("\\"))


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, turn, role, text) from a log of events.

    ``events``: conv_id, message, turn, role, seq, kind, text. In order of ``seq``, a
    ``delta`` adds to the message, an ``edit`` replaces it, and a ``regenerate`` empties it
    for what follows. Other kinds change nothing; a null text adds nothing. Repeated
    deliveries of an event (same ``seq`` and kind) count once. A message without text is empty.
    Each message is folded by itself, so one long conversation is spread over many tasks.
    """
    once = events.dropDuplicates(["conv_id", "message", "seq", "kind"])
    log = F.array_sort(F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))))
    folded = once.groupBy("conv_id", "message", "turn", "role").agg(log.alias("log"))
    last = F.greatest(F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(-1))), F.lit(-1))
    live = F.filter("log", lambda e, i: ((e["kind"] == "delta") & (i > F.col("last"))) | ((e["kind"] == "edit") & (i == F.col("last"))))
    return (folded.withColumn("last", last)
            .select("conv_id", "turn", "role", F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text")))


def render(messages: DataFrame) -> DataFrame:
    """One transcript per conversation from (conv_id, turn, role, text).

    Returns ``conv_id``, ``formatted`` (the transcript) and ``parts``: the transcript cut into
    pieces (text, loss), of which those with ``loss`` are what assistants wrote. Messages
    come in order of turn, null last, ties by role and text; repeated rows are repeated messages; a null role
    or text is written as an empty one.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    one = messages.select("conv_id", F.struct(F.col("turn").isNull().alias("late"), "turn", role.alias("role"), text.alias("text")).alias("m"))
    ordered = one.groupBy("conv_id").agg(F.sort_array(F.collect_list("m")).alias("m"))

    def part(value: Column, loss: Column) -> Column:
        return F.struct(value.alias("text"), loss.alias("loss"))

    parts = F.flatten(F.transform("m", lambda m: F.array(
        part(F.concat(F.lit(START), _role(m["role"]), F.lit("\n")), F.lit(False)),
        part(escape(m["text"]), m["role"] == "assistant"), part(F.lit(END), F.lit(False)))))
    return (ordered.select("conv_id", parts.alias("parts"))
            .select("conv_id", F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), "parts"))


def read_back(transcripts: DataFrame) -> DataFrame:
    """Parse transcripts again: ``turns`` (role, text) from ``formatted``, ``loss_text`` from the loss parts."""
    blocks = F.filter(F.split("formatted", r"<\|im_end\|>\n"), lambda b: b != "")
    head = F.length(F.lit(START)) + 1

    def turn(block: Column) -> Column:
        line = F.instr(block, "\n")
        return F.struct(_plain_role(F.substring(block, head, line - head)).alias("role"), unescape(F.substring(block, line + 1, F.length(block))).alias("text"))

    loss = F.array_join(F.transform(F.filter("parts", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    return transcripts.select("conv_id", F.transform(blocks, turn).alias("turns"), loss.alias("loss_text"), F.length("formatted").alias("formatted_chars"))


def digest(transcripts: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what ``read_back`` finds, to compare with the source."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(transcripts).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
