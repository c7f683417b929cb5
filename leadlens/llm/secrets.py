"""Find credentials in texts; a trigram index says which documents each rule has to read."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import product
from re import _constants as kinds
from re import _parser as regex

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlens.llm.corpus import settle, whole_text

#: Stands in an expanded pattern for text that the pattern leaves open.
OPEN = "\0"
#: Spellings of a pattern that are told apart; beyond that a part counts as open.
MOST_SPELLINGS = 64
#: Matches whose places are summed up at a time.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """A pattern for both Java and Python; `group` must have `least` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: Rules whose finds are counted one by one.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"ghp_[A-Za-z0-9]{36}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)


def _spellings(parsed) -> list[str]:
    """What the pattern may match, in lower case, with OPEN where it allows many characters."""
    found = [""]
    for op, arg in parsed:
        if op is kinds.LITERAL:
            part = [chr(arg).lower()]
        elif op is kinds.SUBPATTERN:
            part = _spellings(arg[-1])
        elif op is kinds.BRANCH:
            part = [x for branch in arg[1] for x in _spellings(branch)]
        elif op is kinds.MAX_REPEAT and arg[:2] == (0, 1):
            part = ["", *_spellings(arg[2])]
        elif op is kinds.MAX_REPEAT and arg[0] == 1:
            part = [x + OPEN + x for x in _spellings(arg[2])] + _spellings(arg[2])
        elif op is kinds.AT:
            part = [""]
        else:
            part = [OPEN]
        part = list(dict.fromkeys(part))
        found = [a + b for a, b in product(found, part if len(part) * len(found) <= MOST_SPELLINGS else [OPEN])]
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of trigrams of which a lower-cased text needs all of one to hold a match; none if any text may."""
    sets = {frozenset(x[i:i + 3] for i in range(len(x) - 2) if OPEN not in x[i:i + 3])
            for x in _spellings(regex.parse(pattern))}
    least = [s for s in sets if not any(other < s for other in sets)]
    return [] if frozenset() in least else sorted(least, key=sorted)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use` of a value that is worked out once, also where lambdas read it again and again."""
    return F.element_at(F.transform(F.array(value), use), 1)


def running_sums(sizes: Column) -> Column:
    """Sum of each element of an array of longs and all before it.

    Sums are formed within blocks and then over the blocks, as appending to an array copies it.
    """
    zero = F.lit(0).cast("long")
    add = lambda done, size: F.concat(done, F.array(F.element_at(done, -1) + size))
    first = F.sequence(F.lit(1), F.greatest(F.size(sizes), F.lit(1)), F.lit(BLOCK))
    total = lambda block: F.aggregate(block, zero, lambda a, b: a + b)
    before = lambda blocks: F.slice(F.aggregate(F.transform(blocks, total), F.array(zero), add), F.lit(1), F.size(blocks))
    within = lambda block, start: F.slice(F.aggregate(block, F.array(start), add), F.lit(2), F.size(block))
    return let(F.transform(first, lambda at: F.slice(sizes, at, BLOCK)),
               lambda blocks: F.flatten(F.zip_with(blocks, before(blocks), within)))


def find_spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches as structs (start, order, end, kind) in code points, from left to right, without overlap.

    The pieces between the matches and the matches themselves add up to the text, which gives the positions.
    """
    long = lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.least

    def spans(matches: Column) -> Column:
        sizes = F.zip_with(F.split(text, rule.pattern, -1), matches,
                           lambda gap, match: (F.length(gap) + F.coalesce(F.length(match), F.lit(0))).cast("long"))
        found = F.filter(F.arrays_zip(matches.alias("match"), let(sizes, running_sums).alias("end")),
                         lambda m: m["match"].isNotNull() & (long(m["match"]) if rule.least else F.lit(True)))
        return F.transform(found, lambda m: F.struct((m["end"] - F.length(m["match"])).alias("start"), F.lit(order).alias("order"),
                                                     m["end"].alias("end"), F.lit(rule.kind).alias("kind")))

    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    return F.when(text.rlike(rule.pattern), let(matches, spans)).otherwise(no_spans())


def no_spans() -> Column:
    zero = F.lit(0).cast("long")
    return F.slice(F.array(F.struct(zero.alias("start"), F.lit(0).alias("order"), zero.alias("end"), F.lit("").alias("kind"))), 1, 0)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row a document: doc_id and `spans`, an array of (start, order, end, kind) by start and rule.

    The index holds a posting (trigram, document) for each trigram that a rule
    needs.  A rule reads the documents whose postings satisfy its query; a rule
    without mandatory trigrams reads all.  A null text counts as empty, and
    rows that repeat get equal spans.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    text, order = whole_text(), {rule.kind: i for i, rule in enumerate(rules)}
    mark = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), text)
    rows = docs.select("doc_id", mark.alias("mark"), text.alias("text"))
    needed = sorted({t for query in queries.values() for some in query for t in some})
    lower = rows.select("mark", F.lower("text").alias("text"))
    postings = lower.select("mark", F.explode(F.array_compact(F.array(
        *(F.when(F.col("text").contains(t), F.lit(t)) for t in needed)))).alias("trigram"))
    have = postings.groupBy("mark").agg(F.collect_set("trigram").alias("have"))
    within = lambda some: F.size(F.array_intersect("have", F.array(*map(F.lit, sorted(some))))) == len(some)
    chosen = [F.when(F.array_contains(F.array(*map(within, query)), True), F.lit(kind))
              for kind, query in queries.items() if query]
    candidates = settle(have.select("mark", F.array_compact(F.array(*chosen)).alias("kinds")).where(F.size("kinds") > 0))

    none = no_spans()
    searched = [F.when(F.array_contains("kinds", rule.kind), find_spans(F.col("text"), rule, order[rule.kind])).otherwise(none)
                for rule in rules if queries[rule.kind]]
    verified = (rows.select("mark", "text").join(candidates, "mark").select("mark", F.concat(none, *searched).alias("indexed"))
                .where(F.size("indexed") > 0).dropDuplicates(["mark"]))
    scanned = [find_spans(F.col("text"), rule, order[rule.kind]) for rule in rules if not queries[rule.kind]]
    return (rows.select("doc_id", "mark", F.concat(none, *scanned).alias("scanned")).join(verified, "mark", "left")
            .select("doc_id", F.array_sort(F.concat("scanned", F.coalesce("indexed", none))).alias("spans")))


def describe_spans(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_secrets(docs: DataFrame) -> DataFrame:
    """One row a document: how many secrets of each base rule, a digest of their spans, and the spans of all rules."""
    base = F.filter("spans", lambda s: s["order"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs).select("doc_id", *(count(rule.kind) for rule in BASE_RULES),
                                     F.sha2(describe_spans(base), 256).alias("base_sha256"),
                                     describe_spans(F.col("spans")).alias("spans"))
