"""Headerless execution feeds: raw lines to typed tables.

Each product has six feeds whose lines are comma-separated with fixed
columns; the leverage feed ends in one bracketed list whose commas belong to
the list.  Parsing rules:

* copies of a line (same symbol, feed and line number) count once;
* blank or whitespace-only lines are skipped, also in the middle of a file;
* the first field is the epoch-millisecond timestamp; a line whose first
  field is not an integer is skipped;
* a numeric field that is not a plain decimal number is null, and missing
  trailing fields are null.

Everything is a built-in expression (``split``, ``rlike``, ``try_cast``,
``transform``), so parsing runs inside generated code, in time that grows in
line with a line's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.scalars import from_epoch_ms, parse_decimal, parse_integer, parse_number

# Column names of the six feeds, after the leading timestamp.
FEED_FIELDS: dict[str, list[str]] = {
    "AVG_LEVERAGE": ["periods", "list"],
    "ORDER_DIVERGENCE": ["instrument", "usd_volume", "latency", "divergence"],
    "RETURN_DIVERGENCE": ["quote", "quote_after_avg_divergence"],
    "MONTHLY_DIVERGENCE": ["average_divergence", "monthly_divergence"],
    "DAILY_FIXED_DIVERGENCE": ["profit_difference"],
    "DAILY_REAL_DIVERGENCE": ["profit_difference"],
}

# Instrument texts that stand for a missing instrument.
MISSING_TEXT = ("", "nan", "N/A")

BLANK = r"^\s*$"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (symbol, feed, line_no); the copies are identical."""
    return lines.dropDuplicates(["symbol", "feed", "line_no"])


def is_blank(line: str | Column = "line") -> Column:
    c = F.col(line) if isinstance(line, str) else line
    return c.isNull() | c.rlike(BLANK)


def _field(i: int) -> Column:
    return F.try_element_at(F.col("_f"), F.lit(i))


def fields_around_list(line: str | Column) -> Column:
    """The comma-separated fields of a line; commas between its first '[' and its last ']' belong to one field.

    The list is taken out first and put back into its field after the split, so a long list is read once.
    """
    c = F.col(line) if isinstance(line, str) else line
    start, end = F.instr(c, "["), F.length(c) - F.instr(F.reverse(c), "]") + 1
    found = F.substring(c, start, end - start + 1)
    short = F.concat(F.substring(c, F.lit(1), start - 1), F.lit("[]"), F.substring(c, end + 1, F.length(c)))
    whole = F.transform(F.split(short, ","), lambda f: F.when(f.contains("[]"), F.replace(f, F.lit("[]"), found)).otherwise(f))
    return F.when((start > 0) & (end > start) & c.contains("]"), whole).otherwise(F.split(c, ","))


def _items(text: Column, parse) -> Column:
    return F.when(F.trim(text) == "", F.array()).otherwise(F.transform(F.split(text, ","), parse))


def scan_list_lines(lines: DataFrame) -> DataFrame:
    """Lines of text (``value``) that hold one list, or one list of lists, between plain fields.

    Returns ``fields`` (the plain fields in their order), ``place`` (how many of them come before the list), ``kind`` (flat or nested),
    ``flat`` (numbers) and ``nested`` (lists of numbers); the one that ``kind`` does not name is null.  An element that is not a finite number is
    null and keeps its place.  Lines without a list are skipped.
    """
    parts = lines.select(fields_around_list("value").alias("all"))
    listed = lambda f: f.rlike(r"^\s*\[.*\]\s*$")
    parts = parts.filter(F.exists("all", listed)).select(
        F.filter("all", lambda f: ~listed(f)).alias("fields"), F.filter("all", listed)[0].alias("text"),
        (F.array_position(F.transform("all", listed), True) - 1).cast("int").alias("place"))
    inner = F.regexp_extract("text", r"^\s*\[(.*)\]\s*$", 1)
    rows = F.split(F.regexp_replace(inner, r"^\s*\[|\]\s*$", ""), r"\]\s*,\s*\[")
    nested = F.col("text").rlike(r"^\s*\[\s*\[")
    return parts.select(
        "fields", "place", F.when(nested, "nested").otherwise("flat").alias("kind"),
        F.when(~nested, _items(inner, parse_number)).cast("array<double>").alias("flat"),
        F.when(nested, F.transform(rows, lambda r: _items(r, parse_number))).cast("array<array<double>>").alias("nested"))


def parse_list(text: Column) -> Column:
    """'[a, b, ...]' to array<double>; '[]' is empty, a missing list is null."""
    inner = F.regexp_extract(text, r"^\s*\[(.*)\]\s*$", 1)
    has = text.isNotNull() & text.rlike(r"^\s*\[.*\]\s*$")
    items = F.transform(F.split(inner, ","), lambda x: parse_decimal(x))
    return F.when(has, F.when(F.trim(inner) == "", F.array().cast("array<double>")).otherwise(items))


def _typed_fields(feed: str) -> list[Column]:
    return [c.alias(name) for name, c in zip(FEED_FIELDS[feed], _typed_fields_over(F.col("_f"), feed))]


def split_fields(lines: DataFrame) -> DataFrame:
    """Non-blank distinct lines with their fields and parsed timestamp (null when unparseable)."""
    x = distinct_lines(lines).filter(~is_blank("line"))
    x = x.select("symbol", "feed", "line_no", fields_around_list("line").alias("_f"))
    return x.withColumn("_ms", parse_integer(_field(1), "bigint"))


def parse_feed(lines: DataFrame, feed: str) -> DataFrame:
    """The typed table of one feed: (symbol, line_no, ts, <feed columns>)."""
    if feed not in FEED_FIELDS:
        raise ValueError(f"unknown feed {feed!r}; use one of {sorted(FEED_FIELDS)}")
    x = split_fields(lines.filter(F.col("feed") == feed)).filter(F.col("_ms").isNotNull())
    return x.select("symbol", "line_no", from_epoch_ms("_ms").alias("ts"), *_typed_fields(feed))


def parse_quality(lines: DataFrame) -> DataFrame:
    """Per (symbol, feed): distinct lines, blank lines, parsed rows and parsed rows with a null field."""
    d = distinct_lines(lines)
    blank = is_blank("line")
    fields = fields_around_list("line")
    first = parse_integer(F.try_element_at(fields, F.lit(1)), "bigint")
    parsed = ~blank & first.isNotNull()
    incomplete = F.lit(False)
    for feed in FEED_FIELDS:
        nulls = F.lit(False)
        for c in _typed_fields_over(fields, feed):
            nulls = nulls | c.isNull()
        incomplete = F.when(F.col("feed") == feed, nulls).otherwise(incomplete)
    return d.groupBy("symbol", "feed").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(parsed).alias("n_rows"),
        F.count_if(parsed & incomplete).alias("n_incomplete"),
    )


def _typed_fields_over(fields: Column, feed: str) -> list[Column]:
    """The feed's typed columns computed from an explicit field array."""
    out = []
    for i, name in enumerate(FEED_FIELDS[feed], start=2):
        raw = F.try_element_at(fields, F.lit(i))
        if name == "instrument":
            out.append(F.when(~raw.isin(*MISSING_TEXT), raw))
        elif name == "periods":
            out.append(parse_integer(raw, "int"))
        elif name == "list":
            out.append(parse_list(raw))
        else:
            out.append(parse_decimal(raw))
    return out


def all_feeds(lines: DataFrame) -> dict[str, DataFrame]:
    """Every feed's typed table."""
    return {feed: parse_feed(lines, feed) for feed in FEED_FIELDS}
