"""Credentials in whole texts, found through an index of trigrams.

A rule's pattern tells which runs of three characters every match must contain. Only
documents with such trigrams can match: their posting lists are intersected for the
trigrams that go together and united for alternatives. The pattern then runs on these
documents alone; rules that demand no trigram run on all. Everything runs as built-in
functions of Spark.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chairside.llm.texts import documents

#: Character classes of up to so many characters are spelled out, and so many alternatives are followed.
SPELLED, FOLLOWED = 4, 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a pattern, and the group that must have ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Matches of the first three kinds are leftmost, don't overlap, and are dropped when too short.
RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("repository", r"gh[opsu]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abp]-[A-Za-z0-9-]{10,}"),
    Rule("private", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("login", r"[a-z]{2,10}://[^\s/:@]{1,64}:[^\s/:@]{3,64}@"),
)


def required_trigrams(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, one of which every match has in full, in lower case.

    An empty alternative means that a match needs none.
    """
    found = {trigrams for trigrams, _ in _follow(parser.parse(pattern), {(frozenset(), "")})}
    return [x for x in sorted(found, key=sorted) if not any(y < x for y in found)]


def _follow(nodes, ways: set[tuple[frozenset[str], str]]) -> set[tuple[frozenset[str], str]]:
    """Extend each way to match so far, its trigrams and last two characters, by ``nodes``."""
    broken = lambda ways: {(trigrams, "") for trigrams, _ in ways}
    for kind, value in nodes:
        if kind is op.LITERAL:
            ways = {_with(way, chr(value).lower()) for way in ways}
        elif kind is op.IN and len(value) <= SPELLED and all(k is op.LITERAL for k, _ in value):
            ways = {_with(way, chr(c).lower()) for way in ways for _, c in value}
        elif kind is op.SUBPATTERN:
            ways = _follow(value[3], ways)
        elif kind is op.BRANCH:
            ways = set().union(*(_follow(branch, ways) for branch in value[1]))
        elif kind is op.MAX_REPEAT and value[1] == 1:
            ways = _follow(value[2], ways) | (ways if value[0] == 0 else set())
        elif kind is op.MAX_REPEAT and value[0] > 0:
            ways = broken(_follow(value[2], ways))
        elif kind is not op.AT:
            ways = broken(ways)
        if len(ways) > FOLLOWED:
            ways = {(frozenset.intersection(*(trigrams for trigrams, _ in ways)), "")}
    return ways


def _with(way: tuple[frozenset[str], str], char: str) -> tuple[frozenset[str], str]:
    trigrams, last = way
    return (trigrams | {last + char} if len(last) == 2 else trigrams), (last + char)[-2:]


#: Matches of a text that are added up together.
TAKEN = 500


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """``trigram, doc_id`` for each of ``trigrams`` in each text, in either case."""
    wanted = F.array(*map(F.lit, trigrams)).cast("array<string>")
    held = F.transform(F.array(F.lower("text")), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))[0]
    return docs.select(F.explode(held).alias("trigram"), "doc_id")


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``doc_id`` and the ``kinds`` of rules whose trigrams its text has."""
    queries = {rule.kind: required_trigrams(rule.pattern) for rule in rules}
    held = (trigram_postings(docs, sorted(set().union(*(t for query in queries.values() for t in query))))
            .groupBy("doc_id").agg(F.collect_set("trigram").alias("held")))
    kinds = [F.when(F.greatest(*(has(t) for t in query), F.lit(False)), F.lit(kind)) for kind, query in queries.items()
             for has in [lambda t: F.size(F.array_except(F.array(*map(F.lit, sorted(t))), "held")) == 0]]
    return held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds")).where(F.size("kinds") > 0)


def rule_spans(rule: Rule, order: int) -> Column:
    """All matches of a rule in ``text``: ``start``, ``order`` of the rule, ``end``, ``kind``.

    Positions are characters; they follow from the lengths of matches and of what lies between.
    """
    pattern = F.lit(rule.pattern)
    long = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda m: F.length(m) >= rule.least)
    parts = F.arrays_zip(F.transform(F.split("text", rule.pattern, -1), F.length).alias("gap"),
                         F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), F.length).alias("size"),
                         long.alias("long"))
    kind = "struct<start:int,order:int,end:int,kind:string>"
    none = F.array().cast(f"array<{kind}>")

    def add(done: Column, part: Column) -> Column:
        start = done.at + part.gap
        end = start + F.coalesce(part["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(part.long, F.concat(done.spans, F.array(span.cast(kind))))
                        .otherwise(done.spans).alias("spans"))

    # Adding a span copies those before it, so matches are taken so many at a time. An array of
    # one, mapped, computes its element once however often the function names it.
    def take(done: Column, some: Column) -> Column:
        begin = F.struct(done.at.alias("at"), none.alias("spans"))
        return F.transform(F.array(F.aggregate(some, begin, add)), lambda own: F.struct(
            own.at.alias("at"), F.concat(done.spans, F.array(own.spans)).alias("spans")))[0]

    portions = F.transform(F.array(parts), lambda own: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(own) - 1) / TAKEN).cast("int")), lambda i: F.slice(own, i * TAKEN + 1, F.lit(TAKEN))))[0]
    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<array<{kind}>>").alias("spans"))
    return F.when(F.rlike("text", pattern), F.aggregate(portions, begin, take, lambda done: F.flatten(done.spans))).otherwise(none)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` and ``secrets``: spans (``start``, ``end``, ``kind``) by start, then by order of the rules.

    A null or empty text has none; rows of one ``doc_id`` are scanned one by one.
    """
    indexed = tuple(rule for rule in rules if frozenset() not in required_trigrams(rule.pattern))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    held = candidates(texts, indexed).withColumnRenamed("doc_id", "of") if indexed else None
    found = texts.join(held, F.col("doc_id").eqNullSafe(F.col("of")), "left") if indexed else texts.withColumn("kinds", F.array())
    spans = [F.when(F.array_contains("kinds", rule.kind), rule_spans(rule, i)) if rule in indexed else rule_spans(rule, i)
             for i, rule in enumerate(rules)]
    return found.select("doc_id", F.array_sort(F.flatten(F.array_compact(F.array(*spans)))).alias("secrets"))


def secrets_in_documents(spark: SparkSession, path: str) -> DataFrame:
    """Secrets in every document: counts and a hash of the three plain kinds, and all spans.

    Spans are written ``kind:start:end`` and joined by commas.
    """
    plain = ("assign", "access", "hex")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, path)).select(
        "doc_id", *map(count, plain), F.sha2(written(F.filter("secrets", lambda s: s.kind.isin(*plain))), 256).alias("base_sha256"),
        written("secrets").alias("spans"))
