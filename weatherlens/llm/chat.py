"""Training text from chat logs: events are folded into final messages, and those are rendered.

A chat service logs events, not finished messages: an answer arrives as
streamed pieces, a user edits a question, an answer is generated again.  The
log is partitioned by conversation and message, sorted by sequence number and
folded into what each message finally said.

A rendered turn is ``<|im_start|>role``, a line break, the text, ``<|im_end|>``
and a line break.  Control strings inside a text are escaped by a backslash
after their first character, so that no text can open or close a turn, and
unescaping gives the text back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>"
# Stands for a line break in a role, which is one line.
BREAK = "<|newline|>"
# What follows the first character of the control strings <|im_start|>, <|im_end|>, <|endoftext|>, <|newline|>, <s>, </s>,
# <<SYS>>, <</SYS>>, [INST] and [/INST].
CONTROL = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|\|newline\|>|/?s>|/?SYS>|/?INST\])"
EVENT_KINDS = ("message", "delta", "edit", "regenerate")


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, r"$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """Fold (conv_id, message, seq, kind, role, text) events into one row per message: conv_id, message, role, text.

    In order of ``seq``, ``message`` and ``edit`` set the text, ``delta``
    appends to it and ``regenerate`` clears it for the deltas that follow.  The
    role is that of the message's first event with one.  Null texts count as
    empty, an unknown or null kind as ``message``; events with equal ``seq``
    are taken in order of kind, role and text.
    """
    kind = F.when(F.col("kind").isin(*EVENT_KINDS), F.col("kind")).otherwise("message")
    event = F.struct("seq", kind.alias("kind"), "role", F.coalesce("text", F.lit("")).alias("text"))
    log = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_list(event)).alias("log"))
    last_reset = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"] != "delta", i).otherwise(0)))
    current = F.slice("log", last_reset + 1, F.size("log"))
    pieces = F.transform(current, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda role: role.isNotNull())
    return log.select("conv_id", "message", F.get(roles, F.lit(0)).alias("role"), F.array_join(pieces, "").alias("text"))


def rendered(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, an array of (text, trained).

    The segments' texts joined together are the training text; ``trained``
    marks those under the loss mask, which are the assistant's texts alone
    without their markers.  Messages follow ``message`` order.  A null role is
    written as an empty one, and a line break in a role as ``<|newline|>``.  One
    conversation is one output row, so its text has to fit into a row.
    """
    turn = F.struct("message", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    turns = messages.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def parts(t: Column) -> Column:
        return F.array(segment(F.concat(F.lit(START), F.replace(escape(t["role"]), F.lit("\n"), F.lit(BREAK)), F.lit("\n")), F.lit(False)),
                       segment(escape(t["text"]), t["role"] == "assistant"),
                       segment(F.lit(END + "\n"), F.lit(False)))

    return turns.select("conv_id", F.flatten(F.transform("turns", parts)).alias("segments"))


def read_back(conversations: DataFrame) -> DataFrame:
    """Parse rendered conversations: conv_id, ``formatted``, ``turns`` as (role, text), and ``learned``, the text under the mask."""
    formatted = conversations.select("conv_id", "segments", F.array_join(F.col("segments.text"), "").alias("formatted"))
    blocks = F.array_remove(F.split("formatted", r"(^|(?<=\n))<\|im_start\|>"), "")
    turns = F.transform(blocks, lambda b: F.struct(
        unescape(F.replace(F.substring_index(b, "\n", 1), F.lit(BREAK), F.lit("\n"))).alias("role"),
        unescape(b.substr(F.char_length(F.substring_index(b, "\n", 1)) + 2,
                          F.char_length(b) - F.char_length(F.substring_index(b, "\n", 1)) - 2 - len(END))).alias("text")))
    learned = F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"]))
    return formatted.select("conv_id", "formatted", turns.alias("turns"), F.array_join(learned, "").alias("learned"))


def as_events(conversations: DataFrame) -> DataFrame:
    """Events for a table of finished rows (conv_id, turn, role, text): each row is one whole message.

    Rows that share a conversation and turn stay separate messages, in order of role and text.
    """
    return conversations.select("conv_id", F.struct("turn", "role", "text", F.monotonically_increasing_id().alias("row")).alias("message"),
                                F.lit(0).alias("seq"), F.lit("message").alias("kind"), "role", "text")
