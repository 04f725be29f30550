"""Secret scans by way of a trigram index.

Running every rule's regular expression over every text is wasteful when most texts hold no secret.
From each rule a Boolean query over trigrams is derived: any match must contain all trigrams of at
least one alternative. Postings of those trigrams are built over all texts, intersected for each
alternative, and only the candidates are searched with the rule's expression. A rule without a
mandatory trigram, such as a run of hexadecimal digits, is searched in every text.
"""

from __future__ import annotations

import re._constants as rx
import re._parser as regex_parser
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollfeat.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` (the end of the match) has ``least`` characters or more."""
    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: A key from its first line to its last. Without a last line it ends with its body: header fields, long runs of
#: base64 characters, quoted or not, and a shorter run on a line of its own.
KEY_RULE = Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
                r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n\\]*+)*+(?:[\s\"'+,>#*|\\]*+[A-Za-z0-9+/=\\]{20,}+)*+"
                r"(?:[\"'+,\x20\t]*+\r?\n[\"'>#*|\x20\t]*+[A-Za-z0-9+/=\\]++(?=[\"',;\x20\t\r]*+(?:\n|\Z)))?+)")
#: An expression that stands for whole runs asks for their least length itself.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
MORE_RULES = (
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abp]-[A-Za-z0-9-]{20,}"),
)
#: Keys come first, as masks of other rules within a key would hide where it begins and ends.
RULES = (KEY_RULE, *BASE_RULES, *MORE_RULES)

_ALWAYS = frozenset([frozenset()])
_MOST = 64


def _exact(op, arg) -> set[str] | None:
    """All strings, lower-cased, that a part of a pattern can match; None if there are many."""
    if op is rx.LITERAL:
        return {chr(arg).lower()}
    if op is rx.AT:
        return {""}
    if op is rx.IN and all(o is rx.LITERAL for o, _ in arg):
        return {chr(a).lower() for _, a in arg}
    if op is rx.BRANCH:
        branches = [_exact_all(branch) for branch in arg[1]]
        return None if None in branches else set().union(*branches)
    if op is rx.SUBPATTERN:
        return _exact_all(arg[-1])
    if op in (rx.MAX_REPEAT, rx.MIN_REPEAT) and arg[1] <= 8 and (one := _exact_all(arg[2])) is not None:
        found = {"".join(p) for n in range(arg[0], arg[1] + 1) for p in product(one, repeat=n) if len(one) ** n <= _MOST}
        return found if len(one) ** arg[1] <= _MOST else None
    return None


def _exact_all(parts) -> set[str] | None:
    found = {""}
    for op, arg in parts:
        one = _exact(op, arg)
        if one is None or len(found) * len(one) > _MOST:
            return None
        found = {a + b for a in found for b in one}
    return found


def _either(queries) -> frozenset:
    found = frozenset().union(*queries)
    return _ALWAYS if frozenset() in found else found


def _both(a: frozenset, b: frozenset) -> frozenset:
    return frozenset(x | y for x in a for y in b) if len(a) * len(b) <= _MOST else a


def _query(parts) -> frozenset:
    query, run = _ALWAYS, {""}

    def closed() -> frozenset:
        return _both(query, _either([{frozenset(s[i:i + 3] for i in range(len(s) - 2))} for s in run]))
    for op, arg in parts:
        one = _exact(op, arg)
        if one is not None and len(run) * len(one) <= _MOST:
            run = {a + b for a in run for b in one}
            continue
        query, run = closed(), {""}
        if op is rx.SUBPATTERN:
            query = _both(query, _query(arg[-1]))
        elif op is rx.BRANCH:
            query = _both(query, _either([_query(branch) for branch in arg[1]]))
        elif op in (rx.MAX_REPEAT, rx.MIN_REPEAT) and arg[0]:
            query = _both(query, _query(arg[2]))
    return closed()


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives of lower-case trigrams; a text that matches holds all of at least one. An empty one: no demand."""
    return _query(regex_parser.parse(pattern))


def candidates(docs: DataFrame, rules: Sequence[Rule], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, kinds): for each id, the rules with mandatory trigrams whose query its texts satisfy."""
    demands = [(rule.kind, n, trigram, len(wanted)) for rule in rules
               for n, wanted in enumerate(sorted(trigram_query(rule.pattern), key=sorted)) for trigram in wanted]
    trigrams = F.array(*[F.lit(t) for t in sorted({d[2] for d in demands})])
    lower = docs.select(F.col(doc_id).alias("id"), F.lower(F.col(text)).alias("text"))
    postings = lower.select("id", F.explode(F.filter(trigrams, lambda t: F.contains(F.col("text"), t))).alias("trigram")).distinct()
    queries = docs.sparkSession.createDataFrame(demands, "kind string, alternative int, trigram string, wanted int")
    met = postings.join(queries, "trigram").groupBy("id", "kind", "alternative", "wanted").count().where("count = wanted")
    return met.groupBy("id").agg(F.collect_set("kind").alias("kinds"))


def _with_kinds(docs: DataFrame, rules: Sequence[Rule], doc_id: str, text: str) -> DataFrame:
    """The documents as ``row`` with the ``kinds`` to search them for."""
    found = candidates(docs, rules, doc_id, text)
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    everywhere = F.array(*[F.lit(r.kind) for r in rules if trigram_query(r.pattern) == _ALWAYS]).cast("array<string>")
    return rows.join(found, F.col("row")[doc_id].eqNullSafe(F.col("id")), "left").select(
        "row", F.concat(F.coalesce("kinds", F.array().cast("array<string>")), everywhere).alias("kinds"))


def _parts(text: Column, rule: Rule) -> Column:
    """The text between matches, each piece with the match behind it and the length of that match's group."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("piece"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda g: F.length(g)).alias("size"))


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Matches of a rule as (start, place of the rule, end), counted in characters."""
    kind = "array<struct<start:int,place:int,end:int>>"

    def add(seen: Column, part: Column) -> Column:
        start = seen.at + F.length(part.piece)
        end = start + F.coalesce(F.length(part.match), F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(part.size >= rule.least, F.concat(seen.spans, span)).otherwise(seen.spans).alias("spans"))
    return F.aggregate(_parts(text, rule), F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans")), add, lambda seen: seen.spans)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id and ``secrets``, an array of (kind, start, end) by start, then rule.

    Places count characters from 0, the end exclusive. A null text counts as empty. Documents that
    share an id, or have none, are searched each on its own. Other columns are ignored.
    """
    kinds, text_of = F.array(*[F.lit(r.kind) for r in rules]), F.coalesce(F.col("row")[text], F.lit(""))
    searched = _with_kinds(docs.select(*dict.fromkeys([doc_id, text])), rules, doc_id, text)
    found = [F.when(F.array_contains("kinds", r.kind), _spans(text_of, r, i)) for i, r in enumerate(rules)]
    spans = F.array_sort(F.flatten(F.array_compact(F.array(*found))))
    return searched.select(F.col("row")[doc_id].alias(doc_id), F.transform(spans, lambda s: F.struct(
        F.get(kinds, s.place).alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("secrets"))


def mask_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, with each character of a secret in ``text`` made a star."""
    def masked(value: Column, rule: Rule) -> Column:
        def put(part: Column) -> Column:
            size = F.when(part.size >= rule.least, part.size).otherwise(0)
            return F.concat(part.piece, F.coalesce(F.concat(F.left(part.match, F.length(part.match) - size), F.repeat(F.lit("*"), size)), F.lit("")))
        return F.array_join(F.transform(_parts(value, rule), put), "")
    searched = _with_kinds(docs, rules, doc_id, text).withColumn("text", F.col("row")[text])
    for rule in rules:
        searched = searched.withColumn("text", F.when(
            F.array_contains("kinds", rule.kind) & F.col("text").rlike(rule.pattern), masked(F.col("text"), rule)).otherwise(F.col("text")))
    return searched.select(*[F.col("text").alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns])


def secret_digests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in the documents table: counts of the base kinds, a digest of their places, and all places."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s.kind.isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(joined(base), 256).alias("base_sha256"),
                        joined("secrets").alias("spans"))
