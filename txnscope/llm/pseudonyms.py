"""Replace personal data by pseudonyms of the same format.

Card numbers, phone numbers, IP addresses and dates are found by pattern and validated. Each
is then permuted within its format by a keyed Feistel network: the same value gets the same
pseudonym in every document, two values never share one (but for dates written in different
orders), and a card number stays valid.
E-mail addresses keep their domain and get a keyed name. Everything runs inside Spark's own
functions, within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.sources.tables import read_table

EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
ADDRESS = r"(?<![0-9A-Za-z.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9A-Za-z]|\.[0-9])"
# North American numbers, + and 8 to 15 digits in any groups, and national numbers as they are written in
# French (pairs), German and British (an area code with 0) and Spanish (nine digits). Digits that may as well be
# an amount, a population or an order number count only after a word for telephoning.
CALL = r"(?i:tel|t\x{E9}l|fon|phone|call|fax|mobile?|m\x{F3}vil|m\x{F3}bil|handy|cell|whatsapp|ruf|appel|llam|joign)"
PHONE = (
    r"(?<![0-9A-Za-z+])(?:(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
    r"|\+[0-9](?:[ .()/-]{0,3}[0-9]){7,14}"
    r"|0[1-9](?:(?: [0-9]{2}){4}|(?:\.[0-9]{2}){4}|(?:-[0-9]{2}){4})"
    r"|(?:\(0[1-9][0-9]{1,4}\) ?|0[1-9][0-9]{1,4} ?/ ?)(?:[0-9]{5,8}|[0-9]{3,4}[ -][0-9]{3,4}|[0-9]{2,3}(?: [0-9]{2}){2,3})"
    r"|0[1-9][0-9]{1,4} (?:[0-9]{3,4} [0-9]{3,4}|[0-9]{2,3}(?: [0-9]{2}){2,3})"
    r"|[6-9][0-9]{2}(?: [0-9]{2}){3}|9[0-9] [0-9]{3} [0-9]{2} [0-9]{2}"
    rf"|(?=[0-9])(?<={CALL}[^0-9\n]{{0,20}})(?:0[1-9][0-9]{{8,9}}|0[1-9][0-9]{{1,4}}[ -][0-9]{{5,8}}|[6-9][0-9]{{2}}(?:(?: [0-9]{{3}}){{2}}|[0-9]{{6}})))"
    r"(?![0-9A-Za-z])"
)
COUNTRY = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
CARD = (
    r"(?<![0-9A-Za-z])(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5})"
    r"(?![0-9A-Za-z])"
)
DATE = r"(?<![0-9A-Za-z./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}([./])[0-9]{2}\2[0-9]{4})(?![0-9A-Za-z/-])"
PERSONAL = "|".join((EMAIL, ADDRESS, CARD, DATE, PHONE))

ROUNDS = 10
DEFAULT_KEY = "change this key in production"
# Dates of 400 years, after which the calendar repeats: 146,097 days, or 189 times 773.
FIRST_DAY, DATE_SIZES = "1800-01-01", (189, 773)


def permuted(a: Column, b: Column, sizes: tuple[Column, Column], key: str, kind: str) -> Column:
    """The pair ``a, b`` under a keyed permutation of all pairs below ``sizes``.

    In each round, a keyed hash of one number is added to the other, within its size.
    """

    def added(to: Column, other: Column, size: Column, i: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), i.cast("string"), other.cast("string")), 256)
        return F.pmod(to + F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size), size)

    def mixed(pair: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 0, F.struct(added(pair["a"], pair["b"], sizes[0], i).alias("a"), pair["b"].alias("b"))
        ).otherwise(F.struct(pair["a"].alias("a"), added(pair["b"], pair["a"], sizes[1], i).alias("b")))

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, mixed)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.transform(F.array(value), use)[0]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """A string of 2 to 18 digits under a keyed permutation of all strings of its length."""
    left = F.floor(F.length(digits) / 2).cast("int")
    right = F.length(digits) - left
    size = lambda n: F.rpad(F.lit("1"), n + 1, F.lit("0")).cast("long")
    a, b = F.substr(digits, F.lit(1), left), F.substr(digits, left + 1, right)
    pair = permuted(a, b, (size(left), size(right)), key, f"{kind}")
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), left, F.lit("0")), F.lpad(p["b"].cast("string"), right, F.lit("0"))))


def check_sum(digits: Column) -> Column:
    """Sum of a number's digits from the right, every second one doubled and its digits added."""
    doubled = F.array(*[F.lit(2 * d - 9 * (d > 4)) for d in range(10)])
    values = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(d == "", 0).when(i % 2 == 1, F.get(doubled, d.cast("int"))).otherwise(d.cast("int")),
    )
    return F.aggregate(values, F.lit(0), lambda total, d: total + d)


def _in_format(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced in turn by ``digits``."""
    before = lambda i: F.length(_digits(F.substr(text, F.lit(1), i + 1)))
    return F.array_join(
        F.transform(F.split(text, ""), lambda c, i: F.when(c.rlike("[0-9]"), F.substr(digits, before(i), F.lit(1))).otherwise(c)), ""
    )


def _card(text: Column, key: str) -> Column:
    def rewritten(digits: Column) -> Column:
        body = permuted_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return _let(body, lambda b: F.concat(b, F.pmod(-check_sum(F.concat(b, F.lit("0"))), F.lit(10)).cast("string")))

    return F.when(check_sum(_digits(text)) % 10 == 0, _in_format(text, _let(_digits(text), rewritten))).otherwise(text)


def _phone(text: Column, key: str) -> Column:
    """All digits are permuted but for the country's code, which follows a +."""
    digits = _digits(text)
    local = F.length(digits) - F.when(text.startswith("+"), F.length(F.regexp_extract(digits, COUNTRY, 0))).otherwise(0)
    code = F.substr(digits, F.lit(1), F.length(digits) - local)
    return _in_format(text, F.concat(code, permuted_digits(F.right(digits, local), key, "phone")))


def _address(text: Column, key: str) -> Column:
    part = lambda i: F.split(text, r"\.")[i].cast("long")
    valid = F.greatest(*[part(i) for i in range(4)]) <= 255
    pair = permuted(part(0) * 256 + part(1), part(2) * 256 + part(3), (F.lit(65536), F.lit(65536)), key, "address")
    byte = lambda n, shift: F.shiftright(n, shift).bitwiseAND(F.lit(255)).cast("string")
    return F.when(
        valid, _let(pair, lambda p: F.concat_ws(".", byte(p["a"], 8), byte(p["a"], 0), byte(p["b"], 8), byte(p["b"], 0)))
    ).otherwise(text)


def _date(text: Column, key: str) -> Column:
    """Year first, or else day first, or month first where only that is a date."""
    year_first = text.rlike("^[0-9]{4}")
    mark = F.when(year_first, "-").otherwise(F.substring(text, 3, 1))
    result = text
    for form in ("MM-dd-yyyy", "dd-MM-yyyy", "yyyy-MM-dd"):
        date = F.try_to_timestamp(F.translate(text, "./", "--"), F.lit(form)).cast("date")
        day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
        sizes = (F.lit(DATE_SIZES[0]), F.lit(DATE_SIZES[1]))
        pair = permuted(F.floor(day / DATE_SIZES[1]), day % DATE_SIZES[1], sizes, key, "date")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _let(pair, lambda p: p["a"] * DATE_SIZES[1] + p["b"]).cast("int"))
        fits = (year_first if form[0] == "y" else ~year_first) & day.between(0, DATE_SIZES[0] * DATE_SIZES[1] - 1)
        result = F.when(fits, F.replace(F.date_format(moved, form), F.lit("-"), mark)).otherwise(result)
    return result


def _email(text: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat(F.lit(f"{key}|email|"), F.lower(text)), 256), 1, 12)
    return F.concat(F.lit("user-"), name, F.regexp_extract(text, "@.*$", 0))


def pseudonym(text: Column, key: str = DEFAULT_KEY) -> Column:
    """The pseudonym of a piece of text that ``PERSONAL`` matched; itself if it isn't valid after all."""
    return (
        F.when(text.contains("@"), _email(text, key))
        .when(text.rlike(f"^(?:{ADDRESS})$"), _address(text, key))
        .when(text.rlike(f"^(?:{CARD})$"), _card(text, key))
        .when(text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$|^[0-9]{2}([./])[0-9]{2}\\1[0-9]{4}$"), _date(text, key))
        .otherwise(_phone(text, key))
    )


def pseudonymized(text: Column, key: str = DEFAULT_KEY) -> Column:
    """``text`` with all personal data replaced; a null stays null."""
    pieces = F.arrays_zip(F.split(text, PERSONAL, -1).alias("gap"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)).alias("found"))
    joined = F.array_join(
        F.transform(pieces, lambda p: F.when(p["found"].isNull(), p["gap"]).otherwise(F.concat(p["gap"], pseudonym(p["found"], key)))), ""
    )
    return F.when(text.rlike("[0-9@]") & text.rlike(PERSONAL), joined).otherwise(text)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = DEFAULT_KEY) -> DataFrame:
    """Replace the personal data in every document: its new text, and whether that differs."""
    documents = read_table(spark, data_dir, "documents")
    text = documents.select("doc_id", F.col("text").alias("original"), pseudonymized(F.col("text"), key).alias("text"))
    return text.select("doc_id", "text", (~F.col("text").eqNullSafe(F.col("original"))).alias("changed"))
