"""Document fingerprints that keep every shingle hash below a fixed share of the hash range.

The size of such a sketch follows the text, so a short text can be found inside a long one.
The sketch of two texts' shingles together is the union of their sketches. The smallest hash
is always kept too, so that no text has an empty sketch. Everything runs inside Spark's own
functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnscope.sources.tables import read_table

SHINGLE_WORDS = 5
# Share of all hashes that are kept: one in KEEP_ONE_IN.
KEEP_ONE_IN = 4
# Ranges of document ids, for each shuffle partition, within which documents are put in order.
RANGES_PER_PARTITION = 4


def sketch(text: Column, keep_one_in: int = KEEP_ONE_IN, width: int = SHINGLE_WORDS) -> Column:
    """Sorted distinct hashes of a text's word shingles that are below the kept share.

    Words are separated by white space and compared in lower case. A text with fewer words
    than a shingle is one shingle; so is a null or empty one, without words.
    """
    words = F.split(F.lower(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " "))), " ")

    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - width, F.lit(0)))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def kept(hashes: Column) -> Column:
        return F.array_sort(F.array_distinct(F.concat(F.array(F.array_min(hashes)), below_limit(hashes, keep_one_in))))

    return _let(_let(words, hashes), kept)


def below_limit(hashes: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The hashes of the kept share."""
    return F.filter(hashes, lambda h: h < -(2**63) + 2**64 // keep_one_in)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def resemblance(a: Column, b: Column) -> Column:
    """Estimated share of the shingles of either text that both have, from 0 to 1."""
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def containment(a: Column, b: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """Estimated share of the first text's shingles that the second has, from 0 to 1; null if too short to tell.

    Only hashes of the kept share are compared: a text's smallest hash needn't be in the other's sketch.
    """
    own = below_limit(a, keep_one_in)
    return F.try_divide(F.size(F.array_intersect(own, b)), F.size(own))


def merge(a: Column, b: Column, keep_one_in: int = KEEP_ONE_IN) -> Column:
    """The sketch of two texts' shingles together."""
    both = F.array_union(a, b)
    return F.array_sort(F.array_distinct(F.concat(F.array(F.array_min(both)), below_limit(both, keep_one_in))))


def written(hashes: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def with_next(documents: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``documents`` with ``next_<column>`` of the row with the next smaller ``key``; after the last comes the first.

    Rows are put in order within ranges of the key that hold about as many rows each. Only
    the first row of each range is looked up from another one. Null keys come last; rows that
    share a key follow each other.
    """
    spark = documents.sparkSession
    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = sorted(set(documents.agg(F.percentile_approx(key, shares, 20 * ranges)).first()[0] or []))
    at = F.lit(0)
    if cuts:
        at = F.when(F.col(key).isNull(), 0).otherwise(1 + F.size(F.filter(F.lit(cuts), lambda cut: cut < F.col(key))))
    ranged = documents.withColumn("range", at)
    first_keys = sorted((r["range"], r["first_key"]) for r in ranged.groupBy("range").agg(F.max(key).alias("first_key")).collect())
    before = [(here, first_keys[i - 1][1]) for i, (here, _) in enumerate(first_keys)]  # one row for each range
    before = spark.createDataFrame(before, "range int, first_key long")
    rows = F.struct(*columns)
    wanted = F.col(key).isin([k for _, k in first_keys if k is not None]) | F.col(key).isNull()
    firsts = documents.where(wanted).groupBy(F.col(key).alias("first_key")).agg(F.max(rows).alias("first"))
    firsts = before.join(firsts, before["first_key"].eqNullSafe(firsts["first_key"])).select("range", "first")
    order = Window.partitionBy("range").orderBy(F.col(key).desc())
    joined = ranged.withColumn("following", F.lead(rows).over(order)).join(firsts, "range")
    following = F.coalesce("following", "first")
    return joined.select(*documents.columns, *[following[c].alias(f"next_{c}") for c in columns])


def document_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy, and estimate how alike neighbours are.

    The edited copy has its last half replaced by the start of the next document, in
    descending order of ids.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    documents = with_next(documents.withColumn("sketch", sketch(F.col("text"))), "doc_id", ["text", "sketch"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substr("text", F.lit(1), F.length("text") - half), F.substr("next_text", F.lit(1), half))
    return (
        documents.withColumn("edited", edited)
        .withColumn("edited_sketch", sketch(F.col("edited")))
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited", 256).alias("edited_sha256"),
            written(F.col("sketch")).alias("fingerprint"),
            written(F.col("edited_sketch")).alias("edited_fingerprint"),
            resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
            resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        )
    )
