"""Finding secrets such as passwords and access keys in texts.

Each rule is a regular expression.  From it follow the trigrams that every match
must contain; an inverted index of these trigrams tells which documents a rule can
match, and only those are searched.  Rules without such trigrams search all texts.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as regex
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.tables import read_table


class Rule(NamedTuple):
    """``least`` is how many characters ``group`` must have; shorter matches are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
)
# Tokens that services mark by a prefix, and private keys.
SERVICE_RULES = (
    Rule("github", r"(?:ghp|gho|ghu|ghs|ghr)_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abeoprs]-[A-Za-z0-9-]{10,}"),
    Rule("webtoken", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("privatekey", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)
GAP = "\0"
# Matches whose places are added up together. Adding to a list copies it, so one
# list for all matches would cost the square of their number.
BLOCK = 256


def _literals(parsed) -> list[str]:
    """The ways to match an expression, as its fixed text with gaps between."""
    ways = [""]
    for kind, value in parsed:
        if kind is kinds.LITERAL:
            own = [chr(value)]
        elif kind is kinds.BRANCH:
            own = [way for branch in value[1] for way in _literals(branch)]
        elif kind is kinds.SUBPATTERN:
            own = _literals(value[3])
        elif kind is kinds.MAX_REPEAT and value[0] <= 1:
            least, most, repeated = value
            own = [way if most == 1 else way + GAP for way in _literals(repeated)] + [""] * (least == 0)
            own = [GAP] if most > 1 and least == 0 else own
        elif kind is kinds.IN and len(value) <= 8 and all(member is kinds.LITERAL for member, _ in value):
            own = [chr(letter) for _, letter in value]
        elif kind is kinds.AT:
            own = [""]
        else:
            own = [GAP]
        ways = [a + b for a in ways for b in own]
    return ways


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of lower-case trigrams: a text that matches contains all of at
    least one alternative.  Empty if some match needs none."""
    found = []
    for way in _literals(regex.parse(pattern)):
        runs = [run.lower() for run in way.split(GAP)]
        trigrams = sorted({run[i:i + 3] for run in runs for i in range(len(run) - 2)})
        if not trigrams:
            return []
        found.append(trigrams)
    # What contains another alternative adds nothing to it.
    return [x for i, x in enumerate(found)
            if not any(set(y) < set(x) or y == x and j < i for j, y in enumerate(found))]


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The postings of ``trigrams``: a row per trigram and document (``row``) with it."""
    listed = F.array(*map(F.lit, trigrams))
    return docs.select("row", F.lower("text").alias("text")).select(
        "row", F.explode(F.filter(listed, lambda x: F.contains("text", x))).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Documents in the intersection of postings that a query asks for: ``row`` and
    the ``rules`` to try."""
    has = F.collect_set("trigram").alias("trigrams")
    meets = [F.when(reduce(Column.__or__, (F.size(F.array_except(F.array(*map(F.lit, alternative)), "trigrams")) == 0
                                           for alternative in query)), F.lit(kind)) for kind, query in queries.items()]
    rules = F.array_compact(F.array(*meets))
    return index.groupBy("row").agg(has).select("row", rules.alias("rules")).where(F.size("rules") > 0)


def _spans(rule: Rule, order: int) -> Column:
    """The rule's matches in ``text``: first character, order of the rule, end, kind."""
    pattern = F.lit(rule.pattern)
    lengths = F.transform(F.split("text", rule.pattern, -1), lambda x: F.length(x))
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    checked = F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda x: F.length(x))
    parts = F.arrays_zip(lengths.alias("gap"), F.transform(matches, lambda x: F.length(x)).alias("match"),
                         checked.alias("checked"))
    empty = F.array().cast("array<struct<start:int,rule:int,stop:int,kind:string>>")
    # The array around the parts makes Spark find them once, not once per block.
    blocks = F.transform(F.array(parts), lambda all_parts: F.transform(
        F.sequence(F.lit(1), F.size(all_parts), F.lit(BLOCK)), lambda i: F.slice(all_parts, i, BLOCK)))[0]

    def step(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        stop = start + F.coalesce(part["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rule"), stop.alias("stop"), F.lit(rule.kind).alias("kind"))
        spans = F.when(part["checked"] >= rule.least, F.concat(done["spans"], F.array(span))).otherwise(done["spans"])
        return F.struct(stop.alias("at"), spans.alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), empty.alias("spans"))
    found = F.aggregate(blocks, F.array(begin), lambda done, block: F.concat(done, F.array(F.aggregate(
        block, F.struct(F.element_at(done, -1)["at"].alias("at"), empty.alias("spans")), step))),
        lambda done: F.flatten(done["spans"]))
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(empty)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + SERVICE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every row: the secrets' ``start`` and ``stop`` in
    characters and their ``kind``, by start and then in the order of the rules.

    A rule's matches are found from left to right and don't overlap.  Null and
    empty texts have none; repeated rows are reported each; further columns are
    ignored.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", text.alias("text"), F.xxhash64(F.coalesce("doc_id", F.lit(-1)), text).alias("row"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    narrowed = {kind: query for kind, query in queries.items() if query}
    everywhere = [_spans(rule, i) for i, rule in enumerate(rules) if rule.kind not in narrowed]
    found = keyed.select("doc_id", "row", F.concat(F.array().cast(
        "array<struct<start:int,rule:int,stop:int,kind:string>>"), *everywhere).alias("own"))
    if narrowed:
        trigrams = sorted({x for query in narrowed.values() for alternative in query for x in alternative})
        tried = keyed.select("row", "text").join(candidates(trigram_index(keyed, trigrams), narrowed), "row")
        parts = [F.when(F.array_contains("rules", rule.kind), _spans(rule, i)).otherwise(F.array())
                 for i, rule in enumerate(rules) if rule.kind in narrowed]
        more = tried.select("row", F.concat(*parts).alias("more")).where(F.size("more") > 0).groupBy("row").agg(
            F.first("more").alias("more"))
        found = found.join(more, "row", "left").withColumn(
            "own", F.concat("own", F.coalesce("more", F.array())))
    return found.select("doc_id", F.sort_array("own").alias("spans"))


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])))


def secrets_in_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Search the corpus for secrets; counts and places per document."""
    found = find_secrets(read_table(spark, source_dir, "documents"))
    counts = [_count("spans", rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda x: x["rule"] < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base).cast("binary"), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"))
