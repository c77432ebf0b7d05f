"""Ingest of uploaded export files into the cleaned transaction table.

Every uploaded file is scanned by its kind: names ending in '.csv' (any case) as
comma-separated text, all others as workbooks. A file is rejected when its scan
yields nothing usable: no content, text ending inside a quoted value, a record
with a non-empty field beyond the header's width, or a workbook that cannot be
decoded (also one that breaks off part-way). Rejected files are reported and
skipped; the others load.

Headers are matched to the six canonical columns ignoring case and outer white
space (inner spacing and punctuation must match); the leftmost of duplicate
headers wins and unmatched columns are dropped. Records of all loaded files are
stacked by canonical column (a column a file lacks is null there) and cleaned by
the same rules as already-split records. A batch whose loaded files lack Merchant
ID, State or Amount altogether fails and contributes no rows.

All steps are joins and aggregations keyed by file or record; per-file tables
(headers, widths, statuses) have one small row per file or header field.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.functions.text import strip_outer
from txnscope.operators.clean import cleaned_fields
from txnscope.operators.restrict import restrict_to, small_side
from txnscope.sources.csv_text import DEFAULT_CHUNK_LINES, has_surplus, pad_fields, text_records
from txnscope.sources.workbook import first_sheet_rows
from txnscope.sources.xlsx import ERROR_CELL
from txnscope.vocab import CANONICAL_COLUMNS, RAW_COLUMN, REQUIRED_COLUMNS

c = F.col

LOADED = "loaded"
REJECTED = "rejected"


class Scan(NamedTuple):
    """Results of scanning a set of uploaded files.

    ``records`` and ``headers`` derive from the materialised scans; ``per_file``
    (one small row per file: status, width, kept headers, batch outcome) is
    materialised once, so every output is the records plus one join with it.
    """

    files: DataFrame  # file_id, batch_id, file_name, is_csv
    headers: DataFrame  # file_id, position, raw_header, canonical, kept
    records: DataFrame  # file_id, record_no, fields (raw, unpadded), is_csv
    per_file: DataFrame  # see _per_file

    @property
    def audit(self) -> DataFrame:
        """Load status and record count of every file."""
        return self.per_file.select("file_id", "batch_id", "file_name", "status", "rows", "reason")


def is_csv_name(file_name: Column) -> Column:
    """True for names ending in '.csv' in any case."""
    return F.lower(file_name).endswith(".csv")


def _canonical(raw_header: Column) -> Column:
    lookup = F.create_map(*[F.lit(x) for name in CANONICAL_COLUMNS for x in (name.lower(), name)])
    return F.try_element_at(lookup, F.lower(strip_outer(raw_header)))


def _headers(csv_recs: DataFrame, book_rows: DataFrame) -> DataFrame:
    """Every header field of every scanned file, mapped to its canonical column."""
    csv_head = csv_recs.where(c("record_index") == 1).select(
        "file_id", F.posexplode("fields").alias("pos", "raw_header")
    ).select("file_id", (c("pos") + 1).cast("int").alias("position"), "raw_header", F.lit(True).alias("from_csv"))
    book_head = book_rows.where(c("row_no") == 1).select(
        "file_id", F.explode("cells").alias("position", "raw_header")
    ).select("file_id", c("position").cast("int").alias("position"), "raw_header", F.lit(False).alias("from_csv"))
    first = Window.partitionBy("file_id", "from_csv", "canonical").orderBy("position")
    return (
        csv_head.unionByName(book_head)
        .withColumn("canonical", _canonical(c("raw_header")))
        .withColumn("kept", c("canonical").isNotNull() & (F.row_number().over(first) == 1))
    )


def _records(csv_recs: DataFrame, book_rows: DataFrame) -> DataFrame:
    """Data records of every scanned file: (file_id, record_no, fields, is_csv); workbook fields by column."""
    csv_data = csv_recs.where(c("record_index") > 1).select(
        "file_id", (c("record_index") - 1).cast("int").alias("record_no"), "fields", F.lit(True).alias("is_csv")
    )
    width = F.array_max(F.map_keys("cells"))
    book_data = book_rows.where(c("row_no") > 1).select(
        "file_id",
        (c("row_no") - 1).cast("int").alias("record_no"),
        F.transform(F.sequence(F.lit(1), F.greatest(width, F.lit(1))), lambda i: F.try_element_at(c("cells"), i)).alias(
            "fields"
        ),
        F.lit(False).alias("is_csv"),
    )
    return csv_data.unionByName(book_data)


def _per_file(
    files: DataFrame,
    headers: DataFrame,
    records: DataFrame,
    csv_recs: DataFrame,
    has_cells: DataFrame,
    check_kinds: bool,
) -> DataFrame:
    """One row per uploaded file: width, kept-header map, status, rows, reason, present columns, batch outcome.

    With ``check_kinds``, records and headers scanned as the wrong kind for their
    file (possible when lines and cells were not narrowed to their files) are dropped.
    """
    if check_kinds:
        kinds = files.select("file_id", c("is_csv").alias("_kind"))
        records = records.join(kinds, "file_id").where(c("is_csv") == c("_kind")).drop("_kind")
        headers = headers.join(kinds, "file_id").where(c("from_csv") == c("_kind")).drop("_kind")
    head = headers.groupBy("file_id").agg(
        F.max("position").alias("width"),
        F.map_from_entries(F.collect_list(F.when(c("kept"), F.struct("canonical", "position")))).alias("columns"),
    )
    widths = head.select("file_id", "width")
    stats = (
        records.join(small_side(widths), "file_id")
        .groupBy("file_id")
        .agg(
            F.count(F.lit(1)).alias("_rows"),
            F.min(F.when(c("is_csv") & has_surplus(c("fields"), c("width")), c("record_no"))).alias("_first_surplus"),
        )
    )
    open_quote = csv_recs.groupBy("file_id").agg(F.max(c("open_quote")).alias("_open_quote"))
    joined = (
        files.join(head, "file_id", "left")
        .join(stats, "file_id", "left")
        .join(open_quote, "file_id", "left")
        .join(has_cells, "file_id", "left")
    )
    reason = (
        F.when(c("is_csv") & c("width").isNull(), F.lit("no readable text"))
        .when(c("is_csv") & F.coalesce(c("_open_quote"), F.lit(False)), F.lit("text ends inside a quoted value"))
        .when(
            c("is_csv") & c("_first_surplus").isNotNull(),
            F.concat(F.lit("record "), c("_first_surplus").cast("string"), F.lit(" has more fields than the header")),
        )
        .when(~c("is_csv") & c("_has_cells").isNull(), F.lit("not a readable workbook"))
    )
    order = F.array(*[F.lit(x) for x in CANONICAL_COLUMNS])
    present = F.filter(order, lambda name: F.coalesce(F.map_contains_key(c("columns"), name), F.lit(False)))
    status = joined.select(
        "file_id",
        "batch_id",
        "file_name",
        "is_csv",
        F.coalesce(c("width"), F.lit(0)).alias("width"),
        "columns",
        F.when(reason.isNull(), F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(reason.isNull(), F.coalesce(c("_rows"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        reason.alias("reason"),
        F.when(reason.isNull(), present).alias("present"),
    )
    per_batch = (
        status.where(c("status") == LOADED)
        .groupBy("batch_id")
        .agg(F.array_distinct(F.flatten(F.collect_list("present"))).alias("batch_present"))
    )
    required = F.array(*[F.lit(x) for x in REQUIRED_COLUMNS])
    missing = F.filter(required, lambda name: ~F.array_contains(c("batch_present"), name))
    return status.join(per_batch, "batch_id", "left").select(
        "file_id",
        "batch_id",
        "file_name",
        "is_csv",
        "width",
        "columns",
        "status",
        "rows",
        "reason",
        "present",
        F.when(c("batch_present").isNotNull(), missing).alias("batch_missing"),
        F.when(c("batch_present").isNotNull(), F.array_contains(c("batch_present"), F.lit("Issue Timestamp"))).alias(
            "batch_has_issue_ts"
        ),
    )


def scan_uploads(
    files: DataFrame, lines: DataFrame, cells: DataFrame, chunk_lines: int = DEFAULT_CHUNK_LINES
) -> Scan:
    """Scan every uploaded file and decide which ones load (and which batches fail)."""
    files = files.select("file_id", "batch_id", "file_name", "workbook_epoch").withColumn(
        "is_csv", is_csv_name(c("file_name"))
    )
    csv_ids = files.where(c("is_csv")).select("file_id")
    book_ids = files.where(~c("is_csv")).select("file_id")
    csv_lines = restrict_to(lines, csv_ids, ["file_id"])
    book_cells = restrict_to(cells, book_ids, ["file_id"])
    narrowed = csv_lines is not lines and book_cells is not cells
    csv_recs = text_records(csv_lines, chunk_lines)
    marker = c("cell_type") == F.lit(ERROR_CELL)
    book_rows = first_sheet_rows(book_cells.where(~marker), files)
    has_cells = (
        book_cells.groupBy("file_id")
        .agg(F.count_if(~marker).alias("_cells"), F.count_if(marker).alias("_errors"))
        .where((c("_cells") > 0) & (c("_errors") == 0))
        .select("file_id", F.lit(True).alias("_has_cells"))
    )
    headers = _headers(csv_recs, book_rows)
    records = _records(csv_recs, book_rows)
    per_file = _per_file(
        files.drop("workbook_epoch"), headers, records, csv_recs, has_cells, check_kinds=not narrowed
    ).checkpoint(eager=True)
    return Scan(files.drop("workbook_epoch"), headers, records, per_file)


def _loaded(scan: Scan) -> DataFrame:
    return scan.per_file.where(c("status") == LOADED)


def normalize_headers(scan: Scan) -> DataFrame:
    """Every header field of every loaded file with its canonical column (or null) and whether it is kept."""
    loaded = small_side(_loaded(scan).select("file_id", c("is_csv").alias("_kind")))
    return (
        scan.headers.join(loaded, "file_id")
        .where(c("from_csv") == c("_kind"))
        .select("file_id", "position", "raw_header", "canonical", "kept")
    )


def project_required(scan: Scan) -> DataFrame:
    """Per loaded file, the canonical columns it supplies, in canonical order."""
    return _loaded(scan).select("file_id", "present")


def scanned_records(scan: Scan, csv: bool) -> DataFrame:
    """Data records (file_id, record_no, fields padded to the header width) of the loaded files of one kind."""
    info = small_side(_loaded(scan).where(c("is_csv") == csv).select("file_id", "width"))
    return scan.records.where(c("is_csv") == csv).join(info, "file_id").select(
        "file_id", "record_no", pad_fields(c("fields"), c("width"), c("is_csv")).alias("fields")
    )


def _aligned(scan: Scan, files: DataFrame) -> DataFrame:
    info = small_side(files.select("file_id", "batch_id", "width", "columns", c("is_csv").alias("_kind")))
    fields = pad_fields(c("fields"), c("width"), c("is_csv"))
    cols = [
        F.try_element_at(fields, F.try_element_at(c("columns"), F.lit(name))).alias(RAW_COLUMN[name])
        for name in CANONICAL_COLUMNS
    ]
    return (
        scan.records.join(info, "file_id")
        .where(c("is_csv") == c("_kind"))
        .select("batch_id", "file_id", "record_no", *cols)
    )


def union_by_name(scan: Scan) -> DataFrame:
    """Records of all loaded files as six raw text columns aligned by canonical name."""
    return _aligned(scan, _loaded(scan)).drop("batch_id")


def batch_columns(scan: Scan) -> DataFrame:
    """Per batch with a loaded file: which required columns its loaded files lack."""
    return (
        _loaded(scan)
        .select("batch_id", c("batch_missing").alias("missing"), "batch_has_issue_ts")
        .dropDuplicates(["batch_id"])
        .select("batch_id", "missing", (F.size("missing") > 0).alias("failed"), c("batch_has_issue_ts").alias("has_issue_ts"))
    )


def ingest(scan: Scan, failed_batches: bool = False) -> DataFrame:
    """The cleaned transaction rows of every loaded file of every batch that does not fail.

    With ``failed_batches``, each file stands alone: columns that it lacks are empty, and none is left out.
    """
    ok = _loaded(scan) if failed_batches else _loaded(scan).where(F.size("batch_missing") == 0)
    raw = _aligned(scan, ok)
    return raw.select(
        "batch_id",
        "file_id",
        "record_no",
        *cleaned_fields(c("account"), c("merchant_id"), c("amount"), c("remit_ts"), c("issue_ts"), c("state")),
    )


def batch_ingest_summary(scan: Scan) -> DataFrame:
    """Per batch of uploaded files: files processed, loaded and rejected, and rows loaded."""
    return scan.per_file.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("files_processed"),
        F.count_if(c("status") == LOADED).alias("files_loaded"),
        F.count_if(c("status") == REJECTED).alias("files_rejected"),
        F.coalesce(F.sum(F.when(c("status") == LOADED, c("rows"))), F.lit(0)).cast("bigint").alias("rows"),
    )


def lost_columns(scan: Scan) -> DataFrame:
    """Headers that nearly name a canonical column which their file doesn't supply, with the values lost.

    They equal its name once all but letters and digits are removed, ignoring case. Several such headers of
    one column give a row each.
    """
    plain = lambda name: F.lower(F.regexp_replace(name, r"[^\p{L}\p{N}]", ""))
    names = F.create_map(*[F.lit(x) for name in CANONICAL_COLUMNS for x in (re.sub("[^a-z]", "", name.lower()), name)])
    loaded = _loaded(scan).select("file_id", "batch_id", "file_name", "width", "present", "batch_missing", c("is_csv").alias("_kind"))
    near = (
        scan.headers.where(c("canonical").isNull())
        .withColumn("canonical", F.try_element_at(names, plain(c("raw_header"))))
        .where(c("canonical").isNotNull())
        .join(small_side(loaded), "file_id")
        .where((c("from_csv") == c("_kind")) & ~F.array_contains("present", c("canonical")))
    )
    wanted = small_side(near.select("file_id", "position", "width", "_kind"))
    value = F.try_element_at(pad_fields(c("fields"), c("width"), c("is_csv")), c("position"))
    lost = (
        scan.records.join(wanted, "file_id")
        .where((c("is_csv") == c("_kind")) & value.isNotNull())
        .groupBy("file_id", "position")
        .agg(F.count(F.lit(1)).alias("lost_values"))
    )
    return near.join(lost, ["file_id", "position"], "left").select(
        "file_id",
        "position",
        "batch_id",
        "file_name",
        "raw_header",
        "canonical",
        F.coalesce("lost_values", F.lit(0)).cast("bigint").alias("lost_values"),
        (F.size("batch_missing") > 0).alias("batch_failed"),
    )
