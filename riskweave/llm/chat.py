"""Rebuilding conversations from event logs and rendering them for training.

A log records what happened to each message of a conversation: text that was
streamed in pieces, edits and regenerated answers.  Folding the events in
order gives the final messages, which a template turns into one text with a
mask over what the model should learn to say.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kinds of events: ``delta`` adds text to its message, ``edit`` replaces what
#: the message says, ``regenerate`` throws it away to start again.
DELTA, EDIT, REGENERATE = "delta", "edit", "regenerate"

START, END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Make control strings harmless: every ``<|`` gets a backslash inside, one more than it had."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def escape_role(role: Column) -> Column:
    """A role stands on a line of its own, so its line breaks are written as ``%0A``."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of each conversation, in order.

    ``events`` has ``conv_id, message_id, seq, kind, role, text``.  A message
    stands where its first event does and says what its events since the last
    ``edit`` or ``regenerate`` add up to.  Its role is that of its first event
    that has one.  Null texts are empty; an unknown or null kind counts as
    ``delta``; events with equal ``seq`` are taken by kind, role and text.

    Returns ``conv_id`` and ``messages``, an array of ``role`` and ``text``.
    Null ids stand for an id of their own.
    """
    event = F.struct("seq", F.coalesce("kind", F.lit(DELTA)).alias("kind"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    events = events.select("conv_id", "message_id", event.alias("event"))
    log = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_list("event")).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin(EDIT, REGENERATE), i).otherwise(0))
    live = F.slice("log", F.array_max(resets) + 1, F.size("log"))
    said = F.array_join(F.transform(F.filter(live, lambda e: e["kind"] != REGENERATE), lambda e: e["text"]), "")
    role = F.coalesce(F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r != ""), F.lit(0)), F.lit(""))
    messages = log.select("conv_id", F.struct(F.col("log")[0]["seq"].alias("seq"), role.alias("role"), said.alias("text"), "message_id").alias("message"))
    ordered = F.array_sort(F.collect_list("message"))
    return messages.groupBy("conv_id").agg(F.transform(ordered, lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("messages"))


def render(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """One training text for each conversation of ``conv_id`` and ``messages``.

    ``segments`` are the pieces of the text in order, each with a flag that
    says whether the loss covers it: the words of the ``learn`` role alone, no
    marks.  ``formatted`` is the whole text.  A conversation without messages
    is an empty text.
    """

    def pieces(message: Column) -> Column:
        head = F.concat(F.lit(START), escape_role(message["role"]), F.lit("\n"))
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(piece(head, F.lit(False)), piece(escape(message["text"]), message["role"] == learn), piece(F.lit(END + "\n"), F.lit(False)))

    segments = F.flatten(F.transform("messages", pieces))
    return conversations.select("conv_id", segments.alias("segments")).withColumn("formatted", F.array_join(F.transform("segments", lambda s: s["text"]), ""))


def read_back(formatted: Column) -> Column:
    """The messages (``role``, ``text``) that a rendered text holds."""
    turns = F.filter(F.split(formatted, F.lit(r"\Q" + END + r"\E\n")), lambda t: t != "")

    def message(turn: Column) -> Column:
        body = F.substr(turn, F.lit(len(START) + 1))
        line = F.position(F.lit("\n"), body)
        return F.struct(unescape_role(F.substr(body, F.lit(1), line - 1)).alias("role"), unescape(F.substr(body, line + 1)).alias("text"))

    return F.transform(turns, message)


def masked(segments: Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
