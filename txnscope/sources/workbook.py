"""Workbook cells -> header and data records.

Input is one row per non-blank cell of a workbook (file_id, sheet_no, row_no,
col_no, cell_type, date_styled, value). Only the first sheet holds transactions;
its row 1 is the header. Cell text follows what a spreadsheet reader yields:
missing-value tokens in any cell as null, text cells as given, numbers as decimal text
without a trailing '.0', and date-formatted numbers as 'yyyy-MM-dd HH:mm:ss' from their
serial day count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.text import is_missing, na_to_null
from txnscope.operators.restrict import small_side

c = F.col

# First day of each workbook date system: serial 0 of the 1900 system is 1899-12-30
# (the 1900 leap-year quirk folded in), serial 0 of the 1904 system is 1904-01-01.
EPOCH_1900 = "1899-12-30 00:00:00"
EPOCH_1904 = "1904-01-01 00:00:00"


def serial_to_text(serial: Column, epoch: Column) -> Column:
    """A date serial (days, fraction = time of day) as 'yyyy-MM-dd HH:mm:ss', rounded to the second."""
    seconds = F.round(serial.try_cast("decimal(38,10)") * F.lit(86400), 0).cast("bigint")
    base = F.when(epoch == 1904, F.lit(EPOCH_1904)).otherwise(F.lit(EPOCH_1900)).cast("timestamp_ntz")
    return F.substring(F.timestamp_add("SECOND", seconds, base).cast("string"), 1, 19)


def cell_text(cell_type: Column, date_styled: Column, value: Column, epoch: Column) -> Column:
    """The text a cell contributes to its record."""
    number = F.when(date_styled, serial_to_text(value, epoch)).otherwise(F.regexp_replace(value, r"\.0$", ""))
    return F.when(cell_type == "n", F.when(~is_missing(value), number)).otherwise(na_to_null(value))


def first_sheet_rows(cells: DataFrame, files: DataFrame) -> DataFrame:
    """Rows of each workbook's first sheet: (file_id, row_no, cells map col_no -> text).

    ``cells`` holds each (file_id, sheet_no, row_no, col_no) once. The result is
    checkpointed so the header row and the data rows are read from one materialised
    grouping of the cells.
    """
    from txnscope.session import checkpoint_dir

    checkpoint_dir(cells.sparkSession)
    epochs = files.select("file_id", "workbook_epoch")
    text = cell_text(c("cell_type"), c("date_styled"), c("value"), c("workbook_epoch"))
    return (
        cells.where(c("sheet_no") == 1)
        .join(small_side(epochs), "file_id", "left")
        .groupBy("file_id", "row_no")
        .agg(F.map_from_entries(F.collect_list(F.struct(c("col_no"), text.alias("text")))).alias("cells"))
        .checkpoint(eager=True)
    )
