r"""Chat formatting by prefix-target expansion.

Every assistant turn becomes an example of its own: all earlier turns as context, then
the reply, of which alone the text is trained on. Turns are written as
``### role: text</turn>`` and a newline. Inside texts and roles a backslash introduces
an escape, so that no text can hold a marker: ``\\`` is a backslash, ``\h`` a number sign
that begins ``###``, ``\l`` the bracket that begins ``</turn>`` and ``\c`` a role's colon.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.regexp_replace(text, "#(?=##)", r"\\h"), F.lit("</turn>"), F.lit("\\l/turn>"))


def unescape(text: Column) -> Column:
    def plain(part: Column) -> Column:
        for code, char in (("\\h", "#"), ("\\l", "<"), ("\\c", ":")):
            part = F.replace(part, F.lit(code), F.lit(char))
        return part

    return F.array_join(F.transform(F.split(text, r"\\\\"), plain), "\\")


def expand_replies(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One example per assistant turn, with the span of code points to train on.

    Returns the conversation's id, ``example`` (the number of turns it holds), ``formatted``,
    ``loss_start`` and ``loss_length`` (in code points of ``formatted``, from 0), and
    ``complete``, true on the example that holds the whole conversation. Where the last turn
    isn't a reply, a last example without trained text keeps the turns that follow.

    Rows go by turn, then role and text; null turns come first. Null roles and texts
    count as empty, repeated rows as turns of their own, and null ids as one conversation.
    Other columns are left out. Examples grow with the square of a conversation's turns,
    since each holds all that precedes it.
    """
    rendered = turns.select(
        F.col(conversation).alias(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role).cast("string"), F.lit("")).alias("role"),
            F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"),
        ).alias("said"),
    )
    whole = rendered.groupBy(conversation).agg(F.sort_array(F.collect_list("said")).alias("said"))
    parts = whole.select(
        conversation,
        F.transform(
            "said",
            lambda t: F.struct(
                (t["role"] == TRAINED_ROLE).alias("trained"),
                F.concat(F.lit("### "), F.replace(escape(t["role"]), F.lit(":"), F.lit("\\c")), F.lit(": ")).alias("head"),
                escape(t["text"]).alias("body"),
            ),
        ).alias("parts"),
    )
    ends = F.filter(F.sequence(F.lit(1), F.size("parts")), lambda n: F.element_at("parts", n)["trained"] | (n == F.size("parts")))
    cut = parts.select(conversation, "parts", F.explode(ends).alias("example"))
    last = F.element_at("parts", F.col("example"))
    context = F.array_join(F.transform(F.slice("parts", 1, F.col("example") - 1), lambda p: F.concat(p["head"], p["body"], F.lit(TURN_END))), "")
    return (
        cut.select(conversation, "example", (F.col("example") == F.size("parts")).alias("complete"), F.concat(context, last["head"]).alias("before"), last.alias("last"))
        .select(
            conversation,
            "example",
            F.concat("before", "last.body", F.lit(TURN_END)).alias("formatted"),
            F.char_length("before").cast("long").alias("loss_start"),
            F.when(F.col("last.trained"), F.char_length("last.body")).otherwise(0).cast("long").alias("loss_length"),
            "complete",
        )
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted example as an array of role and text."""
    turns = F.split(formatted, TURN_END, -1)
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda t: F.struct(
            unescape(F.substring_index(F.substr(t, F.lit(5)), ":", 1)).alias("role"),
            unescape(F.substr(t, F.locate(":", t, 5) + 2)).alias("text"),
        ),
    )


def conversation_digests(examples: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """What a reader gets back from the examples, per conversation: its turns, the text
    under the loss mask, and the length of all its examples."""
    trained = unescape(F.substring(F.col("formatted"), F.col("loss_start").cast("int") + 1, F.col("loss_length").cast("int")))
    back = examples.select(
        conversation,
        F.char_length("formatted").cast("long").alias("chars"),
        F.struct("example", trained.alias("loss")).alias("trained"),
        F.when(F.col("complete"), read_turns(F.col("formatted"))).alias("turns"),
    )
    joined = back.groupBy(conversation).agg(
        F.first("turns", ignorenulls=True).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("trained"))["loss"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return joined.select(
        conversation,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
