"""Document fingerprints from spot signatures, and near-copies by comparing them.

A spot is a place right after common words such as "the" or "und", or the start of the text. Its
signature is the chain of the next content words. Running text has many spots while menus and
tables have few, so a fingerprint follows the prose. Likeness is the Jaccard index of two sets of signatures.
Everything is Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.columns import COMMON_WORDS, let

CHAIN = 2  # content words in a signature
_ANCHOR = "^"


def signatures(text: Column) -> Column:
    """The set of a text's signatures as sorted 32-bit hashes.

    A chain that the end of the text cuts short counts too. A null text, or one without a letter or
    digit, has none.
    """
    plain = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    marked = F.regexp_replace(plain, rf"(?<= )(?:{'|'.join(COMMON_WORDS)}) ", _ANCHOR)  # " on the mat " -> " ^^mat "
    tokens = F.array_remove(F.split(F.regexp_replace(marked, rf"\{_ANCHOR}+ *$", ""), " +"), "")

    def chains(words: Column) -> Column:
        bare = F.transform(words, lambda w: F.ltrim(w, F.lit(_ANCHOR)))
        chain = lambda b: F.transform(
            words, lambda w, i: F.when((i == 0) | w.startswith(_ANCHOR), F.hash(*[F.get(b, i + k) for k in range(CHAIN)]))
        )
        return F.array_compact(let(bare, chain))

    return F.coalesce(F.sort_array(F.array_distinct(let(tokens, chains))), F.array().cast("array<int>"))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard index of two fingerprints, 1 for two empty ones."""
    return F.when(a == b, 1.0).otherwise(let(F.size(F.array_intersect(a, b)), lambda n: n / (F.size(a) + F.size(b) - n)))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Adds ``next_<column>`` from the row with the next higher key; after the last row comes the first.

    Rows are dealt into many key ranges whose borders are keys themselves. The row at a border also goes to the
    range before it, so each range finds its neighbours alone. Rows without a key come first.
    """
    spark = docs.sparkSession
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(k / ranges) for k in range(ranges)])
    borders = sorted(set(docs.agg(F.percentile_approx(key, shares, 10 * ranges)).first()[0] or [0]))
    group = max(1, round(len(borders) ** 0.5))
    groups = [borders[k : k + group] for k in range(0, len(borders), group)]
    up_to = lambda values: F.size(F.filter(values, lambda b: b <= F.col(key)))
    outer = F.greatest(up_to(F.lit([g[0] for g in groups])) - 1, F.lit(0))
    inner = let(outer, lambda g: g * group + up_to(F.get(F.array(*[F.lit(x) for x in groups]), g)) - 1)
    docs = docs.withColumn("__range", F.greatest(F.coalesce(inner, F.lit(0)), F.lit(0)))
    own = F.struct(F.col("__range").alias("range"), F.lit(False).alias("copy"))
    before = F.struct(((F.col("__range") + len(borders) - 1) % len(borders)).alias("range"), F.lit(True).alias("copy"))
    at_border = F.array_contains(F.get(F.array(*[F.lit(x) for x in groups]), F.floor(F.col("__range") / group).cast("int")), F.col(key))
    docs = docs.withColumn("__to", F.explode(F.when(at_border, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("__to.range").orderBy("__to.copy", F.col(key).asc_nulls_first(), *columns)
    following = {f"next_{c}": F.lead(c).over(order) for c in columns}
    return docs.withColumns(following).where("not __to.copy").drop("__range", "__to")


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, with their likeness, to see what an edit does to them.

    The edited copy has its second half replaced by the start of the next document.
    """
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(docs.withColumn("spots", signatures(F.col("text"))), "doc_id", ["text", "spots"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next_text", F.lit(1), half))
    docs = docs.select("doc_id", F.length("text").cast("long").alias("n_chars"), edited.alias("edited"), "spots", "next_spots")
    docs = docs.withColumn("edited_spots", signatures(F.col("edited")))
    shown = lambda c: F.concat_ws(" ", F.col(c).cast("array<string>"))
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        shown("spots").alias("fingerprint"),
        shown("edited_spots").alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"),
    )
