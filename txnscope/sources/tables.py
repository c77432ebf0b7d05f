"""Access to the stored tables of a data folder (one Parquet dataset per table)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

TABLES = (
    "txn_records",
    "upload_batches",
    "upload_files",
    "upload_lines",
    "upload_cells",
    "view_requests",
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a stored table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, where: Column | None = None) -> DataFrame:
    """Read one stored table, of which ``where`` keeps some rows.

    Catalyst prunes columns and pushes filters into the scan. How many tasks read a table
    follows from the session's split size (``spark.sql.files.maxPartitionBytes``).
    """
    df = spark.read.parquet(table_path(data_dir, name))
    return df if where is None else df.where(where)
