"""Formatting conversations for supervised training, one example for each reply.

An assistant turn becomes an example of its own: all turns before it are context, and only
its text is trained on. Turns are marked with control strings. Inside texts these are
escaped, so that no text can end its own turn, and every example can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    r"""Keep control strings out of a text: ``<|`` becomes ``<\|``, and ``<\|`` becomes ``<\\|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    """Also keeps line breaks out, which end the role."""
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def format_replies(turns: DataFrame) -> DataFrame:
    """Training examples from ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id, example, complete, formatted, loss_start, loss_end``. Examples count
    from 0 in the order of the replies. The loss mask covers the characters of ``formatted`` from
    ``loss_start`` up to ``loss_end``. A conversation that does not end with a reply has one more
    example without a loss mask, so that exactly one example, marked ``complete``, holds all turns.

    Turns are ordered by ``turn``, then role, then text, nulls first. A null role or text is
    empty; an empty reply is an example with an empty mask. Repeated rows are turns of their
    own. Rows with a null ``conv_id`` are one conversation. A conversation is put together in one
    task, as each of its examples holds it whole; examples are made one at a time.
    """
    text, role = (F.coalesce(c, F.lit("")) for c in ("text", "role"))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), text.alias("text")).alias("row"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    marked = talks.select(
        "conv_id",
        F.transform("rows", lambda r: F.concat(F.lit(START), _escape_role(r["role"]), F.lit("\n"), escape(r["text"]), F.lit(END))).alias("turns"),
        F.transform("rows", lambda r: F.when(r["role"] == TRAINED_ROLE, F.length(escape(r["text"])))).alias("trained"),
    )
    ends = F.filter(
        F.transform("trained", lambda n, i: F.struct((i + 1).alias("upto"), n.alias("reply"))),
        lambda e: e["reply"].isNotNull() | (e["upto"] == F.size("turns")),
    )
    examples = marked.select("conv_id", "turns", F.posexplode(ends).alias("example", "end"))
    whole = examples.select(
        "conv_id", "example", (F.col("end.upto") == F.size("turns")).alias("complete"),
        F.array_join(F.slice("turns", F.lit(1), F.col("end.upto")), "").alias("formatted"), F.col("end.reply").alias("reply"),
    )
    stop = F.when(F.col("reply").isNotNull(), F.length("formatted") - len(END))
    return whole.select(
        "conv_id", "example", "complete", "formatted", (stop - F.col("reply")).alias("loss_start"), stop.alias("loss_end")
    )


def read_turns(formatted: Column) -> Column:
    """The turns of an example, as an array of ``(role, text)``."""
    pieces = F.filter(F.split(formatted, END.replace("|", r"\|")), lambda p: p != "")

    def turn(piece: Column) -> Column:
        role = F.substring_index(piece, "\n", 1)
        text = F.substring(piece, F.length(role) + 2, F.length(piece))
        return F.struct(
            _unescape_role(F.substring(role, F.lit(len(START) + 1), F.length(role))).alias("role"), unescape(text).alias("text")
        )

    return F.transform(pieces, turn)


def trained_text(formatted: Column, start: Column, end: Column) -> Column:
    """The text under the loss mask as it was before escaping; null without a mask."""
    return unescape(F.substring(formatted, start + 1, end - start))


def summarise(examples: DataFrame) -> DataFrame:
    """Digests of what the examples of each conversation hold, read back from ``formatted``.

    ``turns_sha256`` covers role, line break, text and line break of each turn, and ``loss_sha256``
    the trained texts one after the other.
    """
    said = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id", "example", F.length("formatted").alias("chars"),
        trained_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end")).alias("trained"),
        F.when(F.col("complete"), said).alias("said"),
    ).select(
        "conv_id", "chars", F.size("said").alias("n"), F.sha2(F.array_join("said", ""), 256).alias("sha"),
        F.when(F.col("trained").isNotNull(), F.struct("example", "trained")).alias("reply"),
    )
    joined = read.groupBy("conv_id").agg(
        F.max("n").cast("long").alias("n_turns"), F.max("sha").alias("turns_sha256"),
        F.sum("chars").alias("formatted_chars"), F.sort_array(F.collect_list("reply")).alias("replies"),
    )
    loss = joined.withColumn("loss", F.array_join(F.col("replies.trained"), ""))
    return loss.select(
        "conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars",
    )
