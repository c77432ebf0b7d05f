"""Secret scan: known credential patterns, and strings whose characters look random.

All positions are code points, ends exclusive. The scan runs inside Spark's own
functions. A text is split at the matches of a pattern; the lengths of the pieces and
matches give the positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.sources.tables import read_table

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED = 6
ACCESS = r"AKIA[A-Z0-9]{16,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{24,}+"

# Strings with a digit that may be a secret, and those known to be harmless: UUIDs, sample values, long runs of one kind.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
ALLOWED = (
    r"(?i)^[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$"
    r"|example|sample|placeholder|changeme|your[_-]|x{6}|0123456789|abcdefgh"
    r"|^[0-9]+$|^[a-z]+$|^[a-z]++(?:[-_/][a-z]++)++$"
)
WINDOW = 20
# A long candidate is taken in pieces that start at so many characters from each other and hold all windows that start there.
STEP = 44
# Least entropy in bits of a window, for each class of characters a candidate draws on. A window
# of 20 characters can have 4.32 at most.
MIN_BITS = {"hex": 3.0, "alphanumeric": 3.7, "base64": 3.9}


def spans(text: Column, kind: str, pattern: str, keep=None, tell: Column | None = None) -> Column:
    """Array of ``(start, kind order, kind, end)`` for the leftmost non-overlapping matches.

    ``keep(match)`` may drop matches after they have been found; ``tell`` is a cheap test
    without which a text is not searched.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.arrays_zip(between.alias("gap"), matches.alias("match"))
    empty = F.array().cast("array<struct<start:int,end:int,match:string>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(F.coalesce(piece["match"], F.lit("")))
        new = F.array(F.struct(begin.alias("start"), end.alias("end"), piece["match"].alias("match")))
        return F.struct(end.alias("at"), F.when(piece["match"].isNotNull(), F.concat(state["found"], new)).otherwise(state["found"]).alias("found"))

    found = F.aggregate(pieces, start, step, lambda state: state["found"])
    if keep is not None:
        found = F.filter(found, lambda span: keep(span["match"]))
    listed = F.transform(
        found,
        lambda span: F.struct(span["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), span["end"].alias("end")),
    )
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return F.when(text.rlike(pattern) if tell is None else tell, listed).otherwise(none)


KINDS = ("assign", "access", "hex", "entropy")


def window_bits(value: Column, width: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits over all windows of ``width`` characters.

    The window slides by one character at a time. Only the counts of the character that
    leaves and the one that enters change, so the sum of n*log2(n) over the characters is
    adjusted by those two.
    """
    cost = lambda n: F.when(n > 0, n * F.log2(F.greatest(n, F.lit(1)).cast("double"))).otherwise(0.0)
    count = lambda text, char: F.length(text) - F.length(F.replace(text, char, F.lit("")))
    first = F.substring(value, 1, width)
    total = F.aggregate(
        F.array_distinct(F.split(first, "")), F.lit(0.0), lambda s, c: s + F.when(c == "", 0.0).otherwise(cost(count(first, c)))
    )

    def slide(state: Column, at: Column) -> Column:
        rest = F.substr(value, at + 1, F.lit(width - 1))  # what stays in the window
        leaves, enters = F.substr(value, at, F.lit(1)), F.substr(value, at + width, F.lit(1))
        out, into = count(rest, leaves), count(rest, enters)
        total = state["total"] + cost(out) - cost(out + 1) + cost(into + 1) - cost(into)
        return F.struct(total.alias("total"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.length(value) > width, F.sequence(F.lit(1), F.length(value) - width)).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(total.alias("total"), total.alias("least")), slide, lambda s: s["least"])
    size = F.least(F.length(value), F.lit(width)).cast("double")
    return F.log2(size) - least / size


def looks_random(value: Column) -> Column:
    """Whether a candidate's characters are as mixed as those of a generated key."""
    least = (
        F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), MIN_BITS["hex"])
        .when(value.rlike("^[A-Za-z0-9]+$"), MIN_BITS["alphanumeric"])
        .otherwise(MIN_BITS["base64"])
    )
    mixed = value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    pieces = F.regexp_extract_all(value, F.lit(f"(?=(.{{1,{STEP + WINDOW - 1}}})).{{1,{STEP}}}"), F.lit(1))
    random = F.exists(pieces, lambda piece: (F.length(piece) >= WINDOW) & (window_bits(piece) >= least))
    return mixed & ~value.rlike(ALLOWED) & random


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, assign, access, hex, entropy``: the spans of each kind in every text.

    A null or empty text has no spans. Repeated rows give repeated results.
    """
    text = F.col("text")
    long_enough = lambda match: F.length(F.regexp_extract(match, ASSIGN, 1)) >= MIN_ASSIGNED
    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        spans(text, "assign", ASSIGN, long_enough).alias("assign"),
        spans(text, "access", ACCESS, tell=text.contains("AKIA")).alias("access"),
        spans(text, "hex", HEX).alias("hex"),
        spans(text, "entropy", CANDIDATE, looks_random).alias("entropy"),
    )


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, ordered by start and then by kind, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in every document: counts of the known kinds, and all spans as text."""
    found = scan_secrets(read_table(spark, data_dir, "documents"))
    base = F.concat("assign", "access", "hex")
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written(base), 256).alias("base_sha256"),
        written(F.concat(base, "entropy")).alias("spans"),
    )
