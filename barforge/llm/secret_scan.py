"""Secret scanning with a trigram inverted index, using built-in functions only.

Each rule is a regular expression.  From its syntax follows a Boolean query:
alternatives of trigrams that every match must contain.  Documents are
indexed by the trigrams that any rule asks for; intersecting their postings
leaves the few documents in which a rule can match at all, and only these
are searched with that rule.  Rules without mandatory trigrams search every
document.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barforge.llm import block_filter
from barforge.llm.steps import kept


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters are secrets of this kind."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Formats with a fixed marker: PEM private keys, code-host tokens, chat tokens and signed web tokens.
FORMAT_RULES = (
    Rule("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

MARK, OTHER = "\x01", "\x02"  # neither can be part of a match
MOST_TEXTS = 64


def _literals(nodes) -> list[tuple[list[str], bool]]:
    """Alternatives for a parsed pattern: the literal runs that must occur in it, in order.

    A run that touches the end of an alternative is joined to what follows,
    so each alternative is kept as a list of runs; the flag tells whether the
    last run is still open.
    """
    found: list[tuple[list[str], bool]] = [([], False)]
    for op, value in nodes:
        name = str(op)
        if name == "LITERAL":
            parts = [([chr(value).lower()], True)]
            whole = True
        elif name == "SUBPATTERN":
            parts, whole = _literals(value[3]), True
        elif name == "BRANCH":
            parts, whole = [x for branch in value[1] for x in _literals(branch)], True
        elif name == "MAX_REPEAT" and value[0] == 0 and value[1] == 1:
            parts, whole = [*_literals(value[2]), ([""], True)], True
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts, whole = _literals(value[2]), False
        else:
            parts, whole = [([], False)], False
        joined = []
        for (left, still_open), (right, right_open) in product(found, parts):
            if left and right and still_open:
                runs = [*left[:-1], left[-1] + right[0], *right[1:]]
            else:
                runs = [*left, *right]
            joined.append((runs, right_open and whole))
        if len(joined) > MOST_TEXTS:  # too many alternatives to be worth a query
            joined = [([], False)]
        found = joined
    return found


def trigram_query(pattern: str) -> list[set[str]]:
    """Alternatives of lower-case trigrams, one of which any match contains in full; empty if there is no such query."""
    alternatives = []
    for runs, _ in _literals(re._parser.parse(pattern)):
        grams = {run[i : i + 3] for run in runs for i in range(len(run) - 2)}
        if not grams:
            return []
        if grams not in alternatives:
            alternatives.append(grams)
    return alternatives


def postings(docs: DataFrame, grams: list[str]) -> DataFrame:
    """The inverted index ``(gram, doc_id)`` of the given trigrams, ignoring case."""
    text = docs.select("doc_id", F.lower("text").alias("text"))
    present = F.array_compact(F.array(*[F.when(F.contains("text", F.lit(g)), F.lit(g)) for g in grams]))
    return text.select(F.explode(present).alias("gram"), "doc_id")


def candidates(index: DataFrame, query: list[set[str]]) -> DataFrame:
    """Ids in the postings of all trigrams of at least one alternative."""
    wanted = sorted(set().union(*query))
    lists = index.where(F.col("gram").isin(wanted)).groupBy("doc_id").agg(F.collect_set("gram").alias("grams"))
    tests = [F.size(F.array_except(F.array(*map(F.lit, sorted(x))), F.col("grams"))) == 0 for x in query]
    return lists.where(reduce(Column.__or__, tests)).select("doc_id")


def _spans(text: str, rule: Rule) -> Column:
    """Spans of one rule, as ``array<struct<start, end, kind, place>>`` in code points."""
    parts = F.split(F.regexp_replace(F.col(text), f"({rule.pattern})", f"{MARK}$1{MARK}"), MARK)
    start = F.struct(
        F.lit(0).cast("long").alias("at"), F.lit(False).alias("inside"),
        F.array().cast("array<struct<start:bigint,end:bigint,text:string>>").alias("found"),
    )

    def step(state: Column, part: Column) -> Column:
        end = state["at"] + F.char_length(part)
        span = F.struct(state["at"].alias("start"), end.alias("end"), part.alias("text"))
        return F.struct(
            end.alias("at"), (~state["inside"]).alias("inside"),
            F.when(state["inside"], F.array_append(state["found"], span)).otherwise(state["found"]).alias("found"),
        )

    found = F.aggregate(parts, start, step, lambda state: state["found"])
    secret = F.filter(found, lambda x: F.char_length(F.regexp_extract(x["text"], rule.pattern, rule.group)) >= rule.least)
    return F.transform(secret, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), F.lit(rule.kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + FORMAT_RULES) -> DataFrame:
    """``doc_id`` and ``spans``, an array of ``(start, end, kind)``, for each row of ``docs``.

    Positions count code points and ``end`` is exclusive.  Matches of one
    rule do not overlap; those of different rules may.  Spans are ordered by
    start, then by the order of the rules.  NULL counts as empty text and has
    no spans.  Repeated rows and NULL ids are searched like any other row.
    """
    clean = F.translate(F.coalesce("text", F.lit("")), MARK, OTHER)
    rows = docs.select("doc_id", F.when(F.contains("text", F.lit(MARK)), clean).otherwise(F.coalesce("text", F.lit(""))).alias("text"))
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    asked = {rule: query for rule, query in queries.items() if query}
    grams = sorted(set().union(*(g for query in asked.values() for g in query)))
    if grams:
        index = kept(postings(rows, grams))
        possible = kept(reduce(DataFrame.unionByName, [
            candidates(index, query).select(F.concat_ws(":", F.lit(rule.kind), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))).alias("entry"))
            for rule, query in asked.items()
        ]))
        blocks = block_filter.blocks_for(possible.count())
        members = kept(block_filter.filter_of(possible, "entry", blocks))
    for place, rule in enumerate(rules):
        spans, column = _spans("text", rule), f"_spans_{place}"
        if rule in asked:
            # The filter stands for the candidate list, so that no text is shuffled to meet it.
            rows = rows.withColumn("_entry", F.concat_ws(":", F.lit(rule.kind), F.coalesce(F.col("doc_id").cast("string"), F.lit("-"))))
            rows = block_filter.flag_members(rows, "_entry", members, blocks, "_possible").drop("_entry")
            rows = rows.withColumn(column, F.when(F.col("_possible"), spans).otherwise(F.array())).drop("_possible")
        else:
            rows = rows.withColumn(column, spans)
    places = {rule.kind: place for place, rule in enumerate(rules)}
    place = F.create_map(*[F.lit(x) for item in places.items() for x in item])
    every = F.transform(F.concat(*[F.col(f"_spans_{i}") for i in range(len(rules))]), lambda x: F.struct(
        x["start"].alias("start"), place[x["kind"]].alias("place"), x["end"].alias("end"), x["kind"].alias("kind")))
    return rows.select("doc_id", F.transform(F.sort_array(every), lambda x: F.struct(
        x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
