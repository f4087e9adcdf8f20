"""Chat transcripts as training text, with the spans to learn from, in Spark expressions only.

Turns are written as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``. Neighbouring turns of one role share a block, in which
``<|im_sep|>`` parts their texts. A ``<|`` inside a role or text gets a
backslash before its bar (one more, if it has some already), so no text can
end its turn, and the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _role(role: Column) -> Column:
    """A role on one line; its own line feeds are written as a control string."""
    return F.replace(escape(role), F.lit("\n"), F.lit("<|nl|>"))


def format_chats(turns: DataFrame, *, learned_role: str = "assistant", id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """Write each conversation as one text.

    Returns the id, ``segments`` (``text`` and ``loss``: whether to learn from
    it, which holds for the texts of ``learned_role`` alone) and
    ``formatted``, all segments joined. Turns are sorted by number, then role
    and text, so rows that share a number have one order and repeated rows
    stay. Null roles and texts count as empty. Other columns are not read.
    A conversation is one output row, so it must fit in one task.
    """
    one = F.struct(
        F.col(turn_column).alias("turn"),
        F.coalesce(F.col(role_column).cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"),
    )
    sorted_turns = turns.select(F.col(id_column), one.alias("one")).groupBy(id_column).agg(F.sort_array(F.collect_list("one")).alias("turns"))
    firsts = sorted_turns.withColumn(
        "firsts",
        F.filter(F.sequence(F.lit(0), F.size("turns") - 1), lambda i: (i == 0) | (F.col("turns")[i]["role"] != F.col("turns")[F.greatest(i - 1, F.lit(0))]["role"])),
    )
    merged = firsts.select(
        id_column,
        F.transform(
            "firsts",
            lambda first, k: F.struct(
                F.col("turns")[first]["role"].alias("role"),
                F.transform(
                    F.slice("turns", first + 1, F.coalesce(F.get("firsts", k + 1), F.size("turns")) - first),
                    lambda t: escape(t["text"]),
                ).alias("texts"),
            ),
        ).alias("blocks"),
    )

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(b: Column) -> Column:
        head = F.array(segment(F.concat(F.lit(START), _role(b["role"]), F.lit("\n")), F.lit(False)))
        body = F.flatten(
            F.transform(
                b["texts"],
                lambda text, i: F.array(segment(F.when(i > 0, SEPARATOR).otherwise(""), F.lit(False)), segment(text, b["role"] == learned_role)),
            )
        )
        return F.concat(head, body, F.array(segment(F.lit(END + "\n"), F.lit(False))))

    segments = merged.select(id_column, F.filter(F.flatten(F.transform("blocks", block)), lambda s: s["text"] != "").alias("segments"))
    return segments.withColumn("formatted", F.array_join(F.col("segments.text"), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text as an array of ``role`` and ``text``."""
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    filled = F.slice(blocks, 1, F.size(blocks) - 1)

    def turns(b: Column) -> Column:
        line = F.instr(b, "\n")
        role = unescape(F.replace(F.substr(b, F.lit(len(START) + 1), line - len(START) - 1), F.lit("<|nl|>"), F.lit("\n")))
        return F.transform(F.split(F.substr(b, line + 1), r"<\|im_sep\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return F.flatten(F.transform(filled, turns))


def chat_digests(chats: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Read formatted conversations back and sum them up: turns, learned text and their SHA-256."""
    read = chats.select(
        id_column,
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    return read.select(
        id_column,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
