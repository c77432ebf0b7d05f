"""Keep the cleaned transaction table current as new export records land.

New records arrive as Parquet files in a landing folder (any cut into files). A
Structured Streaming query cleans them with the same column rules as the batch
job and appends to a Parquet table through the file sink. The sink's commit log
and the query checkpoint make the result exactly-once: a stopped query restarted
on the same checkpoint neither loses nor repeats a file's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnscope.operators.clean import CLEANED_SCHEMA, clean_records


def record_stream(spark: SparkSession, landing_dir: str, schema: StructType, max_files: int | None = None) -> DataFrame:
    """Raw transaction records arriving as Parquet files under ``landing_dir``."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing_dir)


def start_clean_append(
    records: DataFrame,
    table_dir: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the query that cleans streaming records and appends them to ``table_dir``."""
    writer = (
        clean_records(records)
        .writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(table_dir)


def read_cleaned(spark: SparkSession, table_dir: str) -> DataFrame:
    """The appended cleaned table; only files committed by the sink are read."""
    return spark.read.schema(CLEANED_SCHEMA).parquet(table_dir)
