"""Quality rules: a table of thresholds on text measures, compiled into one projection.

All measures are Spark's own functions over a row's text, so a filter over any number of
documents is a single scan without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.columns import COMMON_WORDS, let, words

WINDOW = 8


# Common words of Italian, Portuguese, Dutch, Swedish, Danish, Polish, Czech, Turkish, Finnish, Romanian, Hungarian and Indonesian.
MORE_COMMON_WORDS = (
    "che", "di", "e", "gli", "i", "non", "per", "sono", "o", "os", "do", "da", "em", "não", "um", "uma",
    "het", "een", "van", "niet", "met", "och", "att", "som", "det", "är", "og", "at", "til", "på",
    "w", "z", "się", "nie", "jest", "na", "že", "je", "ve", "bir", "bu", "için", "ja", "on", "ei", "että",
    "și", "în", "cu", "az", "és", "hogy", "nem", "dan", "yang", "dengan", "untuk",
)


@dataclass(frozen=True)
class Threshold:
    """A document fails if the measure is under ``low`` or over ``high``, provided it has ``from_words`` words.

    A null measure, one that doesn't apply to the document, never fails.
    """

    measure: str
    low: float | None = None
    high: float | None = None
    from_words: int = 0


# Set so that ordinary prose passes, in any language, and only clear junk fails.
RULES = (
    Threshold("mean_word_length", 2, 25),
    Threshold("symbols_per_word", high=0.5),
    Threshold("common_word_ratio", low=0.01, from_words=100),
    Threshold("repeated_line_ratio", high=0.5),
)


def _measures(text: Column) -> dict[str, Column]:
    """Counts of one text. ``n_repeat_words`` are words in windows of eight that occur again, first one included."""
    split = F.col("__words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "n_words": F.size(split).cast("long"),
        "word_chars": F.length(F.array_join(split, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size(lines).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_common_words": F.size(F.filter(split, lambda w: F.lower(w).isin(*COMMON_WORDS, *MORE_COMMON_WORDS))).cast("long"),
        "n_repeat_words": F.when(F.size(split) > WINDOW, let(_windows(split), _repeated)).otherwise(0).cast("long"),
    }


def _windows(split: Column) -> Column:
    """A hash of each run of eight words, from hashes of one, two and four."""

    def doubled(hashes: Column, step: int) -> Column:
        return let(hashes, lambda h: F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + step))))

    one = F.transform(split, lambda w: F.xxhash64(w))
    return F.slice(doubled(doubled(doubled(one, 1), 2), 4), 1, F.size(split) - (WINDOW - 1))


def _repeated(windows: Column) -> Column:
    """Words in windows whose hash occurs more than once. Sorting puts equal ones side by side."""

    def covered(at: Column) -> Column:
        width = F.transform(at, lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(at, i + 1) - x, F.lit(WINDOW))))
        return F.aggregate(width, F.lit(0), lambda total, x: total + x)

    def twice(ordered: Column) -> Column:
        same = F.filter(
            ordered,
            lambda x, i: F.coalesce(x["h"] == F.get(ordered, i - 1)["h"], F.lit(False))
            | F.coalesce(x["h"] == F.get(ordered, i + 1)["h"], F.lit(False)),
        )
        return let(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(let(ordered, twice))


def measure(docs: DataFrame, column: str = "text") -> DataFrame:
    """Adds the counts and ratios that rules refer to, replacing columns of their names.

    A null text counts as empty; ratios of an empty text are 0. ``common_word_ratio`` is null for texts mostly in
    other scripts than Latin, whose common words aren't listed.
    """
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    docs = docs.withColumn("__words", words(text))
    docs = docs.withColumns(_measures(text)).drop("__words")
    share = lambda a, b: F.coalesce(F.col(a) / F.nullif(F.col(b), F.lit(0)), F.lit(0.0))
    return docs.withColumns(
        {
            "mean_word_length": share("word_chars", "n_words"),
            "symbols_per_word": share("n_symbols", "n_words"),
            "common_word_ratio": F.when(2 * F.regexp_count(text, F.lit(r"[\p{L}&&[^\p{IsLatin}]]")) <= F.col("word_chars"), share("n_common_words", "n_words")),
            "repeated_line_ratio": share("n_dup_lines", "n_lines"),
        }
    )


def verdict(rules: Sequence[Threshold]) -> Column:
    """True where no rule fails, as one expression over the measures."""
    fails = F.lit(False)
    for r in rules:
        value = F.col(r.measure)
        low = value < r.low if r.low is not None else F.lit(False)
        high = value > r.high if r.high is not None else F.lit(False)
        fails = fails | F.coalesce((F.col("n_words") >= r.from_words) & (low | high), F.lit(False))
    return ~fails


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, symbols and repetition of every document, and whether the quality rules keep it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & verdict(RULES)).alias("kept"),
        "mean_word_length",
        "symbols_per_word",
        "common_word_ratio",
        "repeated_line_ratio",
    )
