"""Continuous ingest of uploaded export files.

An upload writes its files' contents under ``<files_root>/batch_id=<b>/file_id=<f>/``
and then one manifest file listing all files of the batch (file_id, batch_id,
file_name, file_index, size_bytes, uploaded_at) into ``manifests_dir``. The
manifest is the commit marker: the streaming query watches the manifests, and for
each micro-batch reads the listed batches' contents, scans and cleans them exactly
as the batch ingest does, and writes the cleaned rows and the per-file audit.

Because a manifest carries a whole upload batch, the rule that fails a batch
lacking Merchant ID, State or Amount sees all of the batch's files at once. Each
micro-batch's output goes to its own epoch partition, replaced on replay, and the
query checkpoint records which manifests were processed, so a file is loaded at
most once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from txnscope.session import scratch_path
from txnscope.sources.loads import read_loads, write_load
from txnscope.sources.files import read_upload_folder
from txnscope.sources.ingest import ingest, scan_uploads

c = F.col

# Most manifests taken at a time, so that a backlog is worked off in bounded steps. Each step runs some
# dozens of Spark jobs whatever its size, so small steps would take far longer than the files themselves.
MANIFESTS_PER_BATCH = 5_000
ROWS_TABLE = "rows"
AUDIT_TABLE = "audit"

INGESTED_SCHEMA = (
    "batch_id bigint, file_id bigint, record_no int, account string, merchant_id string, amount decimal(28,6), "
    "remit_ts_raw string, issue_ts_raw string, issue_ts timestamp_ntz, state string, epoch bigint"
)
AUDIT_SCHEMA = "file_id bigint, batch_id bigint, file_name string, status string, rows bigint, reason string, epoch bigint"


def ingest_manifest_batch(spark: SparkSession, manifest: DataFrame, files_root: str) -> tuple[DataFrame, DataFrame]:
    """Cleaned rows and audit of the uploads listed in ``manifest``.

    Only the folders of the listed batches are read: their ids (at most
    ``MANIFESTS_PER_BATCH``, never transaction data) are gathered to build the paths.
    """
    batch_ids = sorted(r["batch_id"] for r in manifest.select("batch_id").distinct().collect())
    folder = read_upload_folder(spark, [f"{files_root.rstrip('/')}/batch_id={b}" for b in batch_ids], manifest)
    scan = scan_uploads(folder.files, folder.lines, folder.cells)
    return ingest(scan), scan.audit


def start_file_ingest(
    spark: SparkSession,
    manifests_dir: str,
    manifest_schema: StructType,
    files_root: str,
    out_dir: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the query that ingests every upload whose manifest lands in ``manifests_dir``."""

    def process(manifest: DataFrame, epoch_id: int) -> None:
        # A stream's own session plans without adaptive execution. So the manifests are stored, and read by the given one.
        stored = scratch_path(spark, "manifests")
        manifest.write.parquet(stored)
        rows, audit = ingest_manifest_batch(spark, spark.read.schema(manifest_schema).parquet(stored), files_root)
        epoch = F.lit(epoch_id).cast("bigint")
        write_load({ROWS_TABLE: rows.withColumn("epoch", epoch), AUDIT_TABLE: audit.withColumn("epoch", epoch)}, out_dir, [epoch_id])

    writer = (
        spark.readStream.schema(manifest_schema)
        .option("maxFilesPerTrigger", MANIFESTS_PER_BATCH)
        .parquet(manifests_dir)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    """All cleaned rows ingested so far."""
    return read_loads(spark, out_dir, ROWS_TABLE, INGESTED_SCHEMA, "epoch").drop("epoch")


def read_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    """The status of every ingested file."""
    return read_loads(spark, out_dir, AUDIT_TABLE, AUDIT_SCHEMA, "epoch").drop("epoch")
