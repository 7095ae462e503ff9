"""Finding secrets in texts through an inverted index of trigrams.

From each rule's regular expression follow trigrams that any match must contain: a Boolean query,
"all of these or all of those". The index lists, for every trigram some rule asks for, the documents that
contain it. Joining it with the queries leaves few candidates, and only on these the expressions
run. A rule without mandatory trigrams is run on every text. Everything is Spark's own functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import let
from eventlens.llm.storage import stored


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret. Matches are found from left to right without overlap; then those whose ``group`` has
    under ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


BASE_RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Formats that the issuers of these credentials document.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{20,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES

_CHUNK = 128  # places are gathered in chunks, since adding to an array copies it
_MOST = 64  # alternatives kept apart; beyond it a part of a pattern counts as unknown text


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lower-case trigrams; every match of ``pattern`` contains all of at least one set.

    An empty set among them means that some matches have no mandatory trigram.
    """
    # Each alternative is a text in which \0 stands for anything.
    def texts(tree) -> list[str]:
        out = [""]
        for op, value in tree:
            name = str(op)
            if name == "LITERAL":
                new = [chr(value).lower()]
            elif name == "SUBPATTERN":
                new = texts(value[-1])
            elif name == "BRANCH":
                new = [t for branch in value[1] for t in texts(branch)]
            elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
                new = [chr(c).lower() for _, c in value]
            elif name in ("MAX_REPEAT", "MIN_REPEAT", "POSSESSIVE_REPEAT"):
                low, high, inner = value
                once = texts(inner)
                new = ["", *once] if (low, high) == (0, 1) else [f"{t}\0" for t in once] if low else ["\0"]
            elif name == "AT":
                new = [""]
            else:
                new = ["\0"]
            out = [a + b for a in out for b in new] if len(out) * len(new) <= _MOST else [f"{a}\0" for a in out]
        return out

    found = {frozenset(t[k : k + 3] for k in range(len(t) - 2) if "\0" not in t[k : k + 3]) for t in texts(re._parser.parse(pattern))}
    return [s for s in found if not any(other < s for other in found)]


def index(docs: DataFrame, key: str, text: str, trigrams: Sequence[str]) -> DataFrame:
    """The inverted index: a row (trigram, key) for each of ``trigrams`` that a document has, in either case."""
    lower = docs.select(F.col(key).alias("key"), F.lower(F.col(text).cast("string")).alias("lower"))
    has = F.array_compact(F.array(*[F.when(F.contains("lower", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lower.select("key", F.explode(has).alias("trigram"))


def candidates(docs: DataFrame, key: str, text: str, rules: Sequence[SecretRule]) -> DataFrame:
    """Per document that may match: (key, kinds), from the postings that satisfy a rule's trigram query."""
    spark = docs.sparkSession
    wanted = [(r.kind, n, t, len(s)) for r in rules for n, s in enumerate(trigram_query(r.pattern)) for t in sorted(s)]
    queries = spark.createDataFrame(wanted, "kind string, branch int, trigram string, needed int")
    postings = index(docs, key, text, sorted({t for _, _, t, _ in wanted}))
    hits = postings.distinct().join(F.broadcast(queries), "trigram").groupBy("key", "kind", "branch", "needed").count()
    return hits.where("count = needed").groupBy("key").agg(F.collect_set("kind").alias("kinds"))


def spans(text: Column, rule: SecretRule) -> Column:
    """Where a rule matches, as an array of (kind, start, end) in characters, end exclusive."""
    pattern = F.lit(rule.pattern)
    kept = F.regexp_extract_all(text, pattern, F.lit(rule.group))

    def placed(found: Column) -> Column:
        between = F.split(text, rule.pattern, -1)
        sizes = F.zip_with(between, found, lambda gap, match: F.struct(F.length(gap).alias("gap"), F.length(match).alias("size")))
        kind = "array<struct<start:int,end:int>>"
        empty = F.struct(F.lit(0).alias("end"), F.array().cast(kind).alias("last"), F.array().cast(f"array<{kind}>").alias("full"))

        def step(so_far: Column, x: Column) -> Column:
            start = so_far["end"] + x["gap"]
            place = F.array(F.struct(start.alias("start"), (start + x["size"]).alias("end")))
            is_full = F.size(so_far["last"]) >= _CHUNK
            last = F.when(is_full, place).otherwise(F.concat(so_far["last"], place))
            full = F.when(is_full, F.concat(so_far["full"], F.array(so_far["last"]))).otherwise(so_far["full"])
            return F.struct((start + x["size"]).alias("end"), last.alias("last"), full.alias("full"))

        ends = F.aggregate(F.slice(sizes, 1, F.size(found)), empty, step, lambda x: F.flatten(F.concat(x["full"], F.array(x["last"]))))
        both = F.arrays_zip(ends.alias("at"), kept.alias("kept"))
        good = F.filter(both, lambda x: F.length(x["kept"]) >= rule.min_length)
        return F.transform(good, lambda x: F.struct(F.lit(rule.kind).alias("kind"), x["at"]["start"].alias("start"), x["at"]["end"].alias("end")))

    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    return F.when(F.regexp_like(text, pattern), let(F.regexp_extract_all(text, pattern, F.lit(0)), placed)).otherwise(none)


def find(docs: DataFrame, rules: Sequence[SecretRule] = RULES, key: str = "doc_id", text: str = "text", out: str = "secrets") -> DataFrame:
    """Adds every secret's (kind, start, end), ordered by start and then by the rules' order, replacing a column ``out``.

    A null text has none. ``key`` tells documents apart in the index; rows that share one, or have
    none, are checked whenever any of them may match.
    """
    scanned = [r for r in rules if frozenset() in trigram_query(r.pattern)]
    indexed = [r for r in rules if r not in scanned]
    docs = docs.drop(out)
    chosen = stored(candidates(docs, key, text, indexed)).select(F.col("key").alias("__key"), F.col("kinds").alias("__kinds"))
    docs = docs.join(chosen, F.col(key).eqNullSafe(F.col("__key")), "left")
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    none = F.array().cast("array<struct<kind:string,start:int,end:int>>")
    found = [spans(body, r) if r in scanned else F.when(F.array_contains("__kinds", r.kind), spans(body, r)).otherwise(none) for r in rules]
    place = F.create_map(*[F.lit(x) for n, r in enumerate(rules) for x in (r.kind, n)])
    order = F.transform(F.col(out), lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("n"), s["end"].alias("end"), s["kind"].alias("kind")))
    docs = docs.withColumn(out, F.concat(*found))
    ordered = F.transform(F.sort_array(order), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return docs.withColumn(out, F.when(F.size(out) > 1, ordered).otherwise(F.col(out))).drop("__key", "__kinds")


def redact(docs: DataFrame, text: str = "text", secrets: str = "secrets") -> DataFrame:
    """Replaces every secret that ``find`` listed in ``secrets`` by ``[kind]``; overlapping ones become a single mark."""
    state = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(so_far: Column, s: Column) -> Column:
        gap = F.col(text).substr(so_far["at"] + 1, F.greatest(s["start"] - so_far["at"], F.lit(0)))
        mark = F.when(s["start"] >= so_far["at"], F.concat(gap, F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        return F.struct(F.greatest(so_far["at"], s["end"]).alias("at"), F.concat(so_far["done"], mark).alias("done"))

    whole = F.aggregate(secrets, state, step, lambda x: F.concat(x["done"], F.col(text).substr(x["at"] + 1, F.length(text))))
    return docs.withColumn(text, F.when(F.size(secrets) > 0, whole).otherwise(F.col(text)))


def _listed(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passwords, access keys, long hex strings and other credentials in every document, with their places."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    base = [r.kind for r in BASE_RULES]
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    found = find(docs).select("doc_id", "secrets")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(_listed(F.filter("secrets", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"),
    )
