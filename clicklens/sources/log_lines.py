"""Strict parsing of five-field log lines.

A line is split on commas and trailing empty fields are dropped. It is valid
when at least five fields remain; fields 1, 2 and 5 (user_id, item_id, ts) are
optionally signed ASCII decimal integers within 64 bits, field 3 (category_id)
one within 32 bits, and field 4 (behaviour) is kept verbatim, quotes, spaces
and case included. Further fields are ignored. Anything else (empty lines,
headers, a byte-order mark, spaces, carriage returns or decimals in a number
field, overflow, fewer than five fields) is invalid.

The whole check is one set of column expressions evaluated together, so
column pruning can never skip it, and every line gets either typed fields or
a rejection reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An optionally signed run of ASCII digits and nothing else. ``\z`` is the very
# end of the text: ``$`` would also accept a line terminator after the digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
TRAILING_EMPTY_FIELDS = r",+\z"

FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts")


def _integer(text: Column, type_name: str) -> Column:
    """The typed value, or null when the text is not an in-range integer."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_line(line: str | Column = "line") -> Column:
    """Struct of the five typed fields plus ``reason``, null when the line is valid."""
    text = F.col(line) if isinstance(line, str) else line

    def typed(fields: Column) -> Column:
        raw = [F.get(fields, i) for i in range(5)]
        values = [_integer(raw[0], "bigint"), _integer(raw[1], "bigint"), _integer(raw[2], "int"), raw[3], _integer(raw[4], "bigint")]
        reason = F.when(text == F.lit(""), F.lit("empty line")).when(F.size(fields) < F.lit(5), F.lit("fewer than five fields"))
        for name, value in zip(FIELDS, values, strict=True):
            if name != "behavior":
                reason = reason.when(value.isNull(), F.lit(f"bad {name}"))
        return F.struct(*[v.alias(n) for n, v in zip(FIELDS, values, strict=True)], reason.alias("reason"))

    # A list of one set of fields: its elements are split once, however often they are read.
    split = F.array(F.split(F.regexp_replace(text, TRAILING_EMPTY_FIELDS, ""), ",", -1))
    return F.element_at(F.transform(split, typed), 1)


def with_parsed(df: DataFrame, line: str = "line") -> DataFrame:
    """Add a ``parsed`` struct column (five fields and a reason) to rows holding a line."""
    return df.withColumn("parsed", parse_line(line))


def valid_actions(lines: DataFrame, keep: tuple[str, ...] = ("file_name", "line_no")) -> DataFrame:
    """One typed row per valid line, carrying the ``keep`` columns in front."""
    p = with_parsed(lines)
    return p.where(F.col("parsed.reason").isNull()).select(
        *keep, *[F.col(f"parsed.{f}").alias(f) for f in FIELDS]
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """One row per invalid line: where it came from, the line verbatim and why."""
    p = with_parsed(lines)
    return p.where(F.col("parsed.reason").isNotNull()).select(
        "file_name", "line_no", "line", F.col("parsed.reason").alias("reason")
    )


def strict_actions(lines: DataFrame) -> DataFrame:
    """Typed rows of every line, failing the query on the first invalid line it meets.

    The failure is raised inside the tasks with ``raise_error`` and names the
    file and line, so nothing is pulled to the driver to check the input. The
    check is a filter over every line, so no projection can prune it away;
    write the result before filtering it further, so that no other predicate
    runs ahead of the check.
    """
    p = with_parsed(lines)
    message = F.concat(
        F.lit("invalid log line "),
        F.col("file_name"),
        F.lit(":"),
        F.col("line_no").cast("string"),
        F.lit(" ("),
        F.col("parsed.reason"),
        F.lit(")"),
    )
    checked = p.where(
        F.when(F.col("parsed.reason").isNotNull(), F.raise_error(message)).otherwise(F.lit(True))
    )
    return checked.select("file_name", "line_no", *[F.col(f"parsed.{f}").alias(f) for f in FIELDS])
