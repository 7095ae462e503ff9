"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it wrote and returns a table with the same columns; the last
returns token ids. ``run`` writes every stage's result to shared storage before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.language import identify, learned
from eventlens.llm.mixing import mix
from eventlens.llm.near_copies import near_copies
from eventlens.llm.pieces import Pieces, default_model, encode
from eventlens.llm.secrets import find, redact
from eventlens.llm.storage import stored


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents without letters and those that fit no language, and fills in missing language labels."""
    found = identify(docs, learned(docs)).where("not rejected")
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-identical ones. Documents without an id stay, and so do different texts of one id."""
    kept = near_copies(docs).where("kept").select(F.col("doc_id").alias("kept_id"))
    one = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi").withColumn("digest", F.xxhash64("text"))
    return one.dropDuplicates(["doc_id", "digest"]).select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces passwords, keys and other credentials by the name of their kind."""
    clean = redact(find(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats and drops documents so that each source has its target share of all words."""
    return mix(docs).where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, ending in the end id."""
    return encode(docs, Pieces.load(default_model())).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("language", known_languages),
    ("near copies", distinct_documents),
    ("secrets", without_secrets),
    ("mixing", mixed),
    ("tokens", tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir))
    return docs
