"""Token counts by source, language and tokenizer version, kept up to date from changes.

Only signed changes are added up: inserted documents count positive, deleted ones negative,
and of a revised count only the difference. Each batch of changes is reduced to a few totals
and published under its name by a small commit record. Sending a batch again replaces it, so
it counts once.

``update_counts`` finds the changes itself: it compares a table of documents with a ledger of the
documents counted so far, and tokenizes only what is new or has another text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.llm.tokens import VOCABULARY, Tokenizer, read_ranks
from txnscope.operators.restrict import small_side
from txnscope.session import checkpoint_dir, scratch_path
from txnscope.sources.loads import read_loads, write_load
from txnscope.sources.tables import read_table

KEYS = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, documents long, tokens long, batch string"
# What identifies a counted document: a row that differs in any of these is another document.
IDENTITY = ["doc_id", "source", "lang", "digest"]
LEDGER = "doc_id long, source string, lang string, digest binary, tokenizer string, documents long, tokens long, batch string"


def count_tokens(documents: DataFrame, ranks: bytes, version: str = VOCABULARY, kept: Sequence[str] = ("source", "lang")) -> DataFrame:
    """``doc_id``, the ``kept`` columns, ``tokenizer, tokens`` of every document; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer(ranks)
        for batch in batches:
            tokens = pa.array(tokenizer.encode_all(batch["text"])[1], pa.int64())
            yield batch.set_column(batch.schema.get_field_index("text"), "tokens", tokens)

    rows = documents.select(F.col("doc_id").cast("long"), *kept, "text")
    schema = ", ".join(f"{name} {kind}" for name, kind in rows.drop("text").dtypes)
    counts = rows.mapInArrow(run, f"{schema}, tokens bigint")
    return counts.select("doc_id", *kept, F.lit(version).alias("tokenizer"), "tokens")


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the documents of ``counts``."""
    return counts.select(*KEYS, F.lit(1).alias("documents"), "tokens")


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take back the documents of ``counts``, as they were counted before."""
    return counts.select(*KEYS, F.lit(-1).alias("documents"), (-F.col("tokens")).alias("tokens"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes for documents that were counted anew; their keys may have changed, too."""
    return deleted(before).unionAll(inserted(after))


def _totals(changes: DataFrame) -> DataFrame:
    return changes.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))


def commit_changes(changes: DataFrame, folder: str, batch: str) -> None:
    """Add a batch of changes to the totals in ``folder``. A batch that was sent before is replaced."""
    write_load({"totals": _totals(changes).withColumn("batch", F.lit(batch))}, folder, [batch])


def read_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer version; nulls are groups of their own."""
    return _totals(read_loads(spark, folder, "totals", TOTALS, "batch")).where("documents != 0 or tokens != 0")


def _identified(documents: DataFrame) -> DataFrame:
    """``doc_id, source, lang, text, digest``; a null text equals an empty one."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(F.col("doc_id").cast("long"), "source", "lang", "text", F.unhex(F.sha2(text, 256)).alias("digest"))


def find_changes(documents: DataFrame, ledger: DataFrame, ranks: bytes, version: str = VOCABULARY) -> DataFrame:
    """Signed rows that, added to ``ledger``, leave just the rows of ``documents``.

    Both have the columns of ``IDENTITY``, and the ledger also ``documents`` and ``tokens``, which carry
    the sign. Documents that are in the ledger aren't tokenized again. Repeated rows count each time,
    nulls are values of their own, and an empty table takes back all that was counted.
    """
    now = _identified(documents)
    if ledger.isEmpty():
        return count_tokens(now, ranks, version, IDENTITY[1:]).withColumn("documents", F.lit(1).cast("long"))
    each = ledger.select(*IDENTITY, (-F.col("documents")).alias("n"), F.expr("tokens div documents").alias("each"))
    here = now.select(*IDENTITY, F.lit(1).cast("long").alias("n"), F.lit(None).cast("long").alias("each"))
    differing = (
        here.unionAll(each).groupBy(*IDENTITY).agg(F.sum("n").alias("documents"), F.max("each").alias("each"))
        .where("documents != 0").checkpoint()
    )
    known = differing.where("each is not null").select(
        *IDENTITY, F.lit(version).alias("tokenizer"), "documents", (F.col("documents") * F.col("each")).alias("tokens")
    )
    unknown = small_side(differing.where("each is null").select(*(F.col(name).alias(f"new_{name}") for name in IDENTITY)))
    same = [F.col(name).eqNullSafe(F.col(f"new_{name}")) for name in IDENTITY]
    new = count_tokens(now.join(unknown, reduce(and_, same), "left_semi"), ranks, version, IDENTITY[1:])
    return known.unionByName(new.withColumn("documents", F.lit(1).cast("long")))


def update_counts(documents: DataFrame, folder: str, ranks: bytes, batch: str, version: str = VOCABULARY) -> None:
    """Bring the totals in ``folder`` up to a table of documents, as one batch of changes.

    Documents that went are taken back, new ones are added, and of revised ones the difference counts.
    The ledger and the totals are published together, so a run that stops leaves both as they were, and
    a batch that is sent again is found anew against all others. Totals of other tokenizer versions stay,
    if their batches have names of their own. Don't mix this with ``commit_changes`` in one folder.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    counted = read_loads(spark, folder, "ledger", LEDGER, "batch")
    others = counted.where((F.col("tokenizer") == version) & (F.col("batch") != batch))
    changes = find_changes(documents, others, ranks, version).checkpoint()
    tables = {"totals": _totals(changes), "ledger": changes}
    write_load({name: table.withColumn("batch", F.lit(batch)) for name, table in tables.items()}, folder, [batch])


def corpus_token_counts(spark: SparkSession, data_dir: str, folder: str | None = None, batch: str = "documents") -> DataFrame:
    """Bring the totals in ``folder`` (default: new ones) up to the documents of a data folder, and read them."""
    folder = folder or scratch_path(spark, "token-counts")
    update_counts(read_table(spark, data_dir, "documents"), folder, read_ranks(), batch)
    return read_totals(spark, folder)
