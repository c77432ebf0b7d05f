"""Tables that are written load by load, each replacing earlier data of the same batches.

The rows of a load, of one table or several, go to new folders. They count from the moment the
load's commit record, one small file, is there: it names the batches that the load holds. Readers
take each batch from the latest load that names it. So a load that stops before its commit leaves
everything as it was, and a batch that comes back empty loses its old rows.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.restrict import small_side

# CSV tables keep every value exactly: quoted, white space kept, line breaks allowed.
FORMATS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "quoteAll": True,
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}

# Most loads whose folders a read names one by one.
MAX_LISTED = 10_000


def write_load(tables: dict[str, DataFrame], folder: str, batches: Sequence | DataFrame | str, fmt: str = "parquet") -> None:
    """Write tables, by name, as the new content of ``batches``, and publish them together.

    ``batches`` lists the batches of the load, or is a DataFrame with them as its only column, or names
    a column of the first table: then the load holds the batches of the rows written.
    """
    load = write_rows(tables, folder, fmt)
    name, first = next(iter(tables.items()))
    spark = first.sparkSession
    if isinstance(batches, str):
        written = spark.read.schema(first.schema).format(fmt).options(**FORMATS[fmt]).load(f"{folder}/{name}/load={load}")
        batches = written.select(batches)
    elif not isinstance(batches, DataFrame):
        batches = spark.createDataFrame([(str(batch),) for batch in batches], "batch string")
    publish_load(batches, folder, load)


def write_rows(tables: dict[str, DataFrame], folder: str, fmt: str = "parquet") -> str:
    """Write the rows of a load, which readers don't see yet; returns the load's name."""
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    for name, df in tables.items():
        df.write.format(fmt).options(**FORMATS[fmt]).save(f"{folder}/{name}/load={load}")
    return load


def publish_load(batches: DataFrame, folder: str, load: str) -> None:
    """Write the commit record of a load: one file, which is there as a whole or not at all."""
    named = batches.select(F.col(batches.columns[0]).cast("string").alias("batch")).distinct()
    named.select("batch", F.lit(load).alias("load")).coalesce(1).write.mode("append").parquet(f"{folder}/commits")


def read_loads(spark: SparkSession, folder: str, name: str, schema: str, batch_column: str, fmt: str = "parquet") -> DataFrame:
    """The rows of every batch of a table, from the latest load that was published for it.

    A folder without any load gives no rows.
    """
    try:
        commits = spark.read.schema("batch string, load string").parquet(f"{folder}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
    latest = commits.groupBy(F.col("batch").alias("latest_batch")).agg(F.max("load").alias("latest_load"))
    live = [row[0] for row in latest.select("latest_load").distinct().limit(MAX_LISTED + 1).collect()]
    if not live:
        return spark.createDataFrame([], schema)
    # Only loads that still count are listed, so reads don't slow down with each load that was replaced.
    paths = [f"{folder}/{name}/load={load}" for load in live] if len(live) <= MAX_LISTED else [f"{folder}/{name}"]
    reader = spark.read.schema(f"{schema}, load string").format(fmt).options(**FORMATS[fmt]).option("basePath", f"{folder}/{name}")
    rows = reader.load(paths)
    current = (F.col("load") == F.col("latest_load")) & F.col(batch_column).cast("string").eqNullSafe(F.col("latest_batch"))
    return rows.join(small_side(latest), current, "left_semi").drop("load")
