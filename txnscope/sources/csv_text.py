"""Comma-separated text as stored lines -> header and data records.

Input is one row per physical line: (file_id, line_no, text). A field that starts with a
quote may contain commas, doubled quotes and line breaks, so a record can span lines.
Quotes inside other fields are plain text. Whether a line starts inside a quoted field
depends on all earlier lines of its file. But a line can only do one of three things: end
inside or outside whatever came before, keep that state, or turn it over. These effects
combine in any grouping, so no file, however large, is handled by one task: lines are cut
into fixed-size chunks, each chunk's effect is one small row, and these rows give each
chunk the state it starts in. Records are numbered by the same scheme.

Blank lines outside quoted values are skipped. The first record of a file is its header. Of
a record that is still open when its file ends, only the first line is kept; such a file is
rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions.text import na_to_null

c = F.col

# Lines per chunk: the largest window partition the scan builds.
DEFAULT_CHUNK_LINES = 100_000

# One field after its separating comma: a double-quoted value (doubled quotes
# inside) with any text after it, or unquoted text up to the next comma. Records are
# matched with a comma put in front, so every field match is non-empty.
_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf',({_QUOTED}[^,]*+|[^,]*)'

# Text that ends inside a quoted field: complete fields with their commas, then an opening quote.
_ENDS_INSIDE = rf'^(?:(?:{_QUOTED}[^,]*+|[^",][^,]*+)?+,)*+"(?:[^"]++|"")*+\z'


def _with_state(df: DataFrame, keys: list[str], order: str, start: Column) -> DataFrame:
    """Add ``_inside``: 1 for rows that start inside a quoted value, given each group's ``start`` state.

    Each row has an effect on the state: ``_ends`` is the state after it where that is always the same,
    else ``_turns`` is 1 if it turns the state over.
    """
    upto = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turned = df.withColumn("_turned", F.sum("_turns").over(upto))
    # The last known state, less the turns up to it; the turns since then are added again.
    known = F.last(c("_ends") + c("_turned"), ignorenulls=True).over(before)
    return turned.withColumn("_inside", F.pmod(F.coalesce(known, start) + c("_turned") - c("_turns"), F.lit(2))).drop("_turned")


def _chunk_states(lines: DataFrame) -> DataFrame:
    """Per (file_id, chunk): the state its first line starts in, and whether the file ends inside a quoted value."""
    acts = c("_ends").isNotNull() | (c("_turns") == 1)
    effects = F.array_sort(F.collect_list(F.when(acts, F.struct("line_no", "_ends", "_turns"))))  # few lines have quotes

    def after(state: int) -> Column:
        return F.aggregate("_effects", F.lit(state), lambda s, e: F.coalesce(e["_ends"], F.pmod(s + e["_turns"], F.lit(2))))

    chunks = lines.groupBy("file_id", "chunk").agg(effects.alias("_effects")).select(
        "file_id", "chunk", after(0).alias("_out"), after(1).alias("_in")
    )
    chunks = chunks.withColumns(_effect(c("_out"), c("_in")))
    chunks = _with_state(chunks, ["file_id"], "chunk", F.lit(0))
    whole = Window.partitionBy("file_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    last = F.last(F.when(c("_inside") == 1, c("_in")).otherwise(c("_out"))).over(whole)
    return chunks.select("file_id", "chunk", c("_inside").alias("_chunk_inside"), (last == 1).alias("file_open"))


def _effect(after_outside: Column, after_inside: Column) -> dict[str, Column]:
    return {
        "_ends": F.when(after_outside == after_inside, after_outside),
        "_turns": F.when(after_outside > after_inside, 1).otherwise(0),
    }


def mark_lines(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Mark where records open within each chunk of lines.

    ``lines`` holds each (file_id, line_no) once. Adds chunk, opens (the line is a
    record's first line), closes (the next line opens a new record), the running
    count of opened records within the chunk, and file_open (the file ends inside a
    quoted value). Skipped blank lines are dropped.
    """
    w = Window.partitionBy("file_id", "chunk").orderBy("line_no")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    quoted = c("text").contains('"')
    base = lines.select(
        "file_id",
        "line_no",
        "text",
        F.floor((c("line_no") - 1) / chunk_lines).cast("bigint").alias("chunk"),
        F.when(quoted, ends_inside(c("text")).cast("int")).otherwise(0).alias("_out"),
        F.when(quoted, ends_inside(F.concat(F.lit('"_'), c("text"))).cast("int")).otherwise(1).alias("_in"),
    ).withColumns(_effect(c("_out"), c("_in")))
    marked = _with_state(base.join(_chunk_states(base), ["file_id", "chunk"]), ["file_id", "chunk"], "line_no", c("_chunk_inside"))
    return (
        marked.withColumn("opens", c("_inside") == 0)
        .where(~(c("opens") & (c("text") == "")))
        .withColumn("_local_index", F.sum(c("opens").cast("int")).over(upto))
        .withColumn("closes", F.coalesce(F.lead("opens").over(w), F.lit(False)))
        .select("file_id", "chunk", "line_no", "text", "opens", "closes", "_local_index", "file_open")
    )


def assemble_records(marked: DataFrame) -> DataFrame:
    """Records as (file_id, record_index, text) from marked lines; record 1 is the header.

    Multi-line values are joined by line breaks. Records known to fit on one line
    pass straight through; only the others are grouped, so the grouping shuffle
    carries just the lines of multi-line records, without the rest of a file that a
    stray quote leaves open.
    """
    by_file = Window.partitionBy("file_id").orderBy("chunk")
    earlier = F.sum("_opens").over(by_file.rowsBetween(Window.unboundedPreceding, -1))
    records = F.sum("_opens").over(by_file.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    per_chunk = marked.groupBy("file_id", "chunk").agg(F.sum(c("opens").cast("int")).alias("_opens"))
    carry = per_chunk.select("file_id", "chunk", F.coalesce(earlier, F.lit(0)).alias("_earlier"), records.alias("_records"))
    assigned = (
        marked.join(carry, ["file_id", "chunk"])
        .withColumn("record_index", (c("_earlier") + c("_local_index")).cast("bigint"))
        .where(c("opens") | ~c("file_open") | (c("record_index") < c("_records")))
    )
    single = assigned.where(c("opens") & c("closes")).select("file_id", "record_index", "text")
    multi = (
        assigned.where(~(c("opens") & c("closes")))
        .groupBy("file_id", "record_index")
        .agg(F.array_sort(F.collect_list(F.struct("line_no", "text"))).alias("_parts"))
        .select(
            "file_id",
            "record_index",
            F.array_join(F.transform(c("_parts"), lambda p: p["text"]), "\n").alias("text"),
        )
    )
    return single.unionByName(multi)


def text_records(lines: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES) -> DataFrame:
    """Split records of comma-separated files: (file_id, record_index, fields, open_quote).

    The result is checkpointed: every later step (header, widths, audit, output)
    reads the materialised records instead of re-running the scan. So are the marked
    lines, which two branches read.
    """
    from txnscope.session import checkpoint_dir

    checkpoint_dir(lines.sparkSession)
    return (
        assemble_records(mark_lines(lines, chunk_lines).checkpoint())
        .select(
            "file_id",
            "record_index",
            split_fields(c("text")).alias("fields"),
            ends_inside(c("text")).alias("open_quote"),
        )
        .checkpoint(eager=True)
    )


def ends_inside(text: Column) -> Column:
    """True for text, starting outside a quoted value, that ends inside one."""
    return text.rlike(_ENDS_INSIDE)


def split_fields(text: Column) -> Column:
    """The fields of one record: quotes removed, doubled quotes undone, nothing trimmed."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), 1)

    def unquote(x: Column) -> Column:
        value = F.regexp_extract(x, f"^{_QUOTED}", 0)  # text may follow it
        inner = F.substring(value, 2, F.length(value) - 2)
        return F.when(value == "", x).otherwise(F.concat(F.replace(inner, F.lit('""'), F.lit('"')), F.substr(x, F.length(value) + 1)))

    return F.transform(raw, lambda x: F.when(x.startswith('"'), unquote(x)).otherwise(x))


def pad_fields(fields: Column, width: Column, tokens_to_null: Column | bool = True) -> Column:
    """Exactly ``width`` fields: short records padded with nulls, extra fields dropped.

    With ``tokens_to_null`` (a flag or boolean column) missing-value tokens become null.
    """
    flag = F.lit(tokens_to_null) if isinstance(tokens_to_null, bool) else tokens_to_null
    positions = F.when(width > 0, F.sequence(F.lit(1), F.greatest(width, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return F.transform(
        positions,
        lambda i: F.when(flag, na_to_null(F.try_element_at(fields, i))).otherwise(F.try_element_at(fields, i)),
    )


def has_surplus(fields: Column, width: Column) -> Column:
    """True when a record has a non-empty field beyond the header's width."""
    extra = F.slice(fields, width + 1, F.greatest(F.size(fields) - width, F.lit(1)))
    return (F.size(fields) > width) & F.exists(extra, lambda x: x != "")
