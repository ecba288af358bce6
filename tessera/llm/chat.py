"""Chat transcripts as training examples: one per assistant reply, with all turns before it as context.

A turn is written ``<turn>role``, a line break, the text, ``</turn>`` and a line break. Where a
text itself holds ``<turn>`` or ``</turn>``, a backslash is put after the ``<``; where it holds
such a string with backslashes already there, it gets one more. No text can then end a turn,
and taking one backslash away gives the text back exactly. Other characters stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn>", "</turn>\n"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<(\\*/?turn>)"), F.lit(r"<\\$1"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(r"<\\(\\*/?turn>)"), F.lit(r"<$1"))


def reply_examples(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """``conversation, reply, formatted, loss_start, loss_end``: one example per assistant turn.

    ``formatted`` holds every turn up to the reply, ``reply`` is the reply's place among the
    turns (from 0), and only code points from ``loss_start`` up to ``loss_end`` are trained on.
    A conversation that does not end with a reply gets one more example of all its turns with
    an empty span, so nothing is lost. Rows are ordered by turn, then role and text; a null
    role or text counts as empty. One conversation must fit in a row.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                    F.coalesce(text, F.lit("")).alias("text"))
    talks = rows.groupBy(conversation).agg(F.array_sort(F.collect_list(said)).alias("_said"))
    header = lambda s: F.concat(F.lit(OPEN), F.url_encode(s["role"]), F.lit("\n"))
    talks = talks.withColumn("_turns", F.transform("_said", lambda s: F.concat(
        header(s), escape(s["text"]), F.lit(CLOSE))))
    last = F.size("_said") - 1
    chosen = F.filter(F.sequence(F.lit(0), last), lambda i: (F.get("_said", i)["role"] == "assistant") | (i == last))
    each = talks.withColumn("reply", F.explode(chosen)).withColumn("_own", F.get("_said", F.col("reply")))
    formatted = F.array_join(F.slice("_turns", F.lit(1), F.col("reply") + 1), "")
    trained = F.when(F.col("_own.role") == "assistant", F.length(F.get("_turns", F.col("reply")))
                     - F.length(header(F.col("_own"))) - len(CLOSE)).otherwise(0)
    return (each.withColumn("formatted", formatted).withColumn("loss_end", F.length("formatted") - len(CLOSE))
            .select(conversation, "reply", "formatted", (F.col("loss_end") - trained).alias("loss_start"), "loss_end"))


def read_back(examples: DataFrame, conversation: str) -> DataFrame:
    """``conversation, turns, loss``: the turns (role, text) and the trained text that the examples hold."""
    span = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    whole = F.split(F.max_by("formatted", "reply"), CLOSE, -1)
    body = lambda t: F.substring(t, F.lit(len(OPEN) + 1), F.length(t))
    role = lambda t: F.substring_index(body(t), "\n", 1)
    turns = F.transform(F.slice("_whole", F.lit(1), F.size("_whole") - 1), lambda t: F.struct(
        F.url_decode(role(t)).alias("role"),
        unescape(F.substring(body(t), F.length(role(t)) + 2, F.length(t))).alias("text")))
    trained = F.array_join(F.transform(F.array_sort("_loss"), lambda s: s["text"]), "")
    return (examples.groupBy(conversation).agg(
        whole.alias("_whole"), F.collect_list(F.struct("reply", unescape(span).alias("text"))).alias("_loss"),
        F.sum(F.length("formatted")).alias("formatted_chars"))
        .select(conversation, turns.alias("turns"), trained.alias("loss"), "formatted_chars"))
