"""Personal data: replace it by pseudonyms of the same format that stay equal across documents.

Found are e-mail addresses, IPv4 addresses, payment-card numbers (valid check digit), telephone
numbers, national insurance numbers of the form 000-00-0000, and calendar dates. A match is a list of
digits, each with its own radix: 10 for a digit, 26 for a letter, 256 for an address byte, 1 for what
stays. A keyed Feistel network permutes all such lists of one format among themselves: each round
adds a keyed hash of one half to the other, digit by digit, modulo the radix. So equal values get
equal pseudonyms everywhere, different ones stay different, and only the key leads back.

Card numbers get the check digit that fits; dates move within their cycle of 28 years, in which the
calendar repeats, so they stay valid. Only Spark's own expressions are used.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.sources.tables import read_table

ROUNDS = 8
KEY_CONF = "rollfeat.pseudonym.key"

#: Each kind of value with its pattern, in the order in which they are tried at a place.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+){0,8}\.[A-Za-z]{2,24}(?![A-Za-z0-9])",
    "ip": r"(?<![0-9.])(?:(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])\.){3}(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?!\.?[0-9])",
    "national_id": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "date": r"(?<![0-9A-Za-z./-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9A-Za-z-])",
}
#: The usual groupings, looked for at every place, so that a number in front or behind does not hide a card.
_USUAL_CARD = (r"(?<![0-9A-Za-z])(?=([0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5})(?![0-9A-Za-z]))")
_LOCAL_PHONE = r"(?<![0-9A-Za-z+])(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9A-Za-z])"
#: Where a value begins that a telephone or card number in front of it must not run into.
_NEXT = "|".join([*PATTERNS.values(), _LOCAL_PHONE])
#: At most 15 digits, the country's included.
_PHONE = (rf"(?<![0-9A-Za-z+])\+[0-9]{{1,3}}[ .-]?(?:\([0-9]{{1,4}}\)[ .-]?)?[0-9]{{2,5}}(?:(?:[ .-](?!{_NEXT}|<card>))?[0-9]{{2,5}}){{1,3}}"
          rf"(?![0-9A-Za-z])(?<!\+{'[ .()-]{0,2}[0-9]' * 16}[0-9 .()-]{{0,20}})|{_LOCAL_PHONE}")
#: All kinds of values; ``<card>`` stands for the valid card numbers of a text.
_ANY = "|".join(f"(?:{p})" for p in [*PATTERNS.values(), _PHONE, "(?<![0-9A-Za-z])<card>"])
_NOTHING = "(?!)"
PATTERNS["phone"] = _PHONE.replace("<card>", _NOTHING)
#: Digits in any grouping.
PATTERNS["card"] = rf"(?<![0-9A-Za-z])[0-9](?:(?:[ -](?!{_NEXT}))?[0-9]){{12,18}}(?![0-9A-Za-z])"
#: 28 years, 10,227 days, as the product of two radices; the first cycle starts in 1901.
_CYCLE = (21, 487)
_CYCLE_START = "1901-01-01"


def _permute(digits: Column, radices: Column, key: Column) -> Column:
    """The Feistel network over a list of digits."""
    half = F.floor((F.size(digits) + 1) / 2)

    def one_round(state: Column, number: Column) -> Column:
        first = number % 2 == 0
        other = F.when(first, F.slice(state, half + 1, F.size(state) - half)).otherwise(F.slice(state, F.lit(1), half))
        pad = F.sha2(F.concat_ws("|", key, number.cast("string"), F.array_join(other.cast("array<string>"), ",")), 256)

        def add(digit: Column, i: Column) -> Column:
            shift = F.conv(F.substring(F.sha2(F.concat_ws("|", pad, i.cast("string")), 256), F.lit(1), F.lit(8)), 16, 10).cast("long")
            return F.when((i < half) == first, (digit + shift) % F.get(radices, i)).otherwise(digit)
        return F.transform(state, add)
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), digits, one_round)


def _characters(value: Column, fixed: Column, key: Column) -> Column:
    """Permute the letters and digits behind the first ``fixed`` characters; the rest stays."""
    codes = F.transform(F.split(value, ""), lambda c: F.ascii(c))

    def base(code: Column, i: Column) -> Column:
        return F.when(i < fixed, code).when(code.between(48, 57), 48).when(code.between(65, 90), 65).when(code.between(97, 122), 97).otherwise(code)
    radix = F.transform(codes, lambda c, i: F.when(i < fixed, 1).when(c.between(48, 57), 10).when(
        c.between(65, 90) | c.between(97, 122), 26).otherwise(1).cast("long"))
    bases = F.transform(codes, base)
    moved = _permute(F.zip_with(codes, bases, lambda c, b: (c - b).cast("long")), radix, key)
    return F.array_join(F.zip_with(moved, bases, lambda d, b: F.chr(d + b)), "")


def _luhn_sum(digits: Column, odd: int) -> Column:
    """The checksum of a number's digits, doubling those at an even distance (plus ``odd``) from its end."""
    doubled = F.transform(F.reverse(F.split(digits, "")), lambda d, i: F.when(
        i % 2 == odd, (d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5)).otherwise(d.cast("int")).cast("long"))
    return F.aggregate(doubled, F.lit(0).cast("long"), lambda a, b: a + b)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid_card(value: Column) -> Column:
    return _luhn_sum(_digits(value), 1) % 10 == 0


def _pattern(text: Column) -> Column:
    """What to look for in a text: all kinds of values, but of card numbers only its valid ones."""
    found = F.concat(F.regexp_extract_all(text, F.lit(PATTERNS["card"]), F.lit(0)), F.regexp_extract_all(text, F.lit(_USUAL_CARD), F.lit(1)))
    cards = F.when(text.rlike("[0-9](?:[ -]?[0-9]){12}"), F.array_join(F.filter(F.array_distinct(found), _valid_card), "|"))
    return F.replace(F.lit(_ANY), F.lit("<card>"), F.when(cards != "", F.concat(F.lit("(?:"), cards, F.lit(")(?![0-9A-Za-z])"))).otherwise(_NOTHING))


def _pseudonym(kind: str, value: Column, key: Column) -> Column:
    """The pseudonym of a match; null where it is not a valid value of its kind."""
    key = F.concat_ws("|", key, F.lit(kind))
    if kind == "email":
        at = F.locate("@", value)
        return F.concat(_characters(F.left(value, at - 1), F.lit(0), key), F.substring(value, at, F.length(value)))
    if kind == "ip":
        parts = F.split(value, r"\.").cast("array<long>")
        return F.array_join(_permute(parts, F.transform(parts, lambda _: F.lit(256).cast("long")), key).cast("array<string>"), ".")
    if kind == "card":
        # The last digit is left out of the permutation and computed anew.
        body = _characters(F.left(value, F.length(value) - 1), F.lit(0), key)
        return F.when(_valid_card(value), F.concat(body, ((10 - _luhn_sum(_digits(body), 0) % 10) % 10).cast("string")))
    if kind == "phone":
        prefix = F.length(F.regexp_extract(value, r"^\+[0-9]{1,3}(?=[ .(-])", 0))
        return F.when(F.length(_digits(value)).between(7, 15), _characters(value, prefix, key))
    if kind == "date":
        day = F.datediff(F.try_to_timestamp(value, F.lit("yyyy-MM-dd")).cast("date"), F.lit(_CYCLE_START).cast("date"))
        place, span = day % (_CYCLE[0] * _CYCLE[1]), F.array(*[F.lit(r).cast("long") for r in _CYCLE])
        moved = _permute(F.array(F.floor(place / _CYCLE[1]), (place % _CYCLE[1]).cast("long")), span, key)
        return F.when(day >= 0, F.date_add(F.lit(_CYCLE_START).cast("date"), (
            day - place + F.get(moved, F.lit(0)) * _CYCLE[1] + F.get(moved, F.lit(1))).cast("int")).cast("string"))
    return _characters(value, F.lit(0), key)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", counts: str = "n_replaced") -> DataFrame:
    """The documents with personal data in ``text`` replaced, and how many values were in column ``counts``.

    Rows, their order of columns and texts without such data stay as they are; a null text stays
    null and has none. A column already named ``counts`` is replaced.
    """
    secret = F.lit(key)
    docs = docs.drop(counts)
    # Values are looked for only in texts with a digit or an @; only there are pieces and values taken apart.
    likely = F.col(text).rlike("[0-9@]")
    names = [c for c in docs.columns if c != text]
    parted = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("others") if names else F.struct(F.lit(0)).alias("others"), F.col(text).alias("text"),
        F.when(likely, _pattern(F.col(text))).alias("pattern"))
    parted = parted.select("others", "text", "pattern", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("values"))
    parted = parted.select("others", "text", F.when(F.size("values") > 0, F.split("text", F.col("pattern"))).alias("pieces"), "values")

    def replace(value: Column) -> Column:
        pseudonym = F.coalesce(*[F.when(value.rlike(f"^(?:{pattern})$"), _pseudonym(kind, value, secret))
                                 for kind, pattern in PATTERNS.items()])
        return F.struct(F.coalesce(pseudonym, value).alias("text"), pseudonym.isNotNull().cast("long").alias("found"))
    replaced = parted.select("others", "text", "pieces", F.transform("values", replace).alias("values"))
    joined = F.concat(F.get("pieces", F.lit(0)), F.array_join(F.zip_with(
        "values", F.slice("pieces", 2, F.size("values")), lambda v, piece: F.concat(v.text, piece)), ""))
    found = F.aggregate("values", F.lit(0).cast("long"), lambda n, v: n + v.found)
    result = replaced.select("others", F.coalesce(joined, "text").alias("text"), F.coalesce(found, F.lit(0)).cast("long").alias("found"))
    return result.select(*[F.col("text").alias(c) if c == text else F.col("others")[c].alias(c) for c in docs.columns],
                         F.col("found").alias(counts))


def pseudonymized_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents table with personal data replaced, under the key in the session's settings.

    Without one, a random key is used once: values stay linked within the result, and nobody can lead them back.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, spark.conf.get(KEY_CONF, None) or secrets.token_hex(32))
