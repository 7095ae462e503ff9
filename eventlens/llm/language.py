"""Language identification with interpolated Kneser-Ney models over characters.

One model per language gives each character's probability after the three before it. Models are
fitted on a bounded sample of labelled documents. All languages share sorted arrays of packed
character runs, so one search finds a run's probability in every language at once; a run no
language has seen falls back to shorter ones. The language with the lowest cross-entropy per
character wins, and a text that fits even this one badly is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.memory import tidy

ORDER = 4
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _codes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters of all texts as 16-bit codes, other runs as one space, and each text's offsets.

    Every text starts with ORDER - 1 spaces, the context of its first letter.
    """
    if not _letters:
        _letters.append(np.array([chr(c).isalpha() for c in range(0x110000)]))
    start = " " * (ORDER - 1)
    padded = [start + (t or "").lower() for t in texts]
    codes = np.frombuffer("".join(padded).encode("utf-32-le", "replace"), np.uint32)
    ends = np.concatenate(([0], np.cumsum([len(t) for t in padded], dtype=np.int64)))
    letter = _letters[0][codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    for k in range(ORDER - 1):
        keep[ends[:-1] + k] = True
    count = np.concatenate(([0], np.cumsum(keep)))
    return np.where(letter, codes & 0xFFFF, 32)[keep].astype(np.uint64), count[ends]


def _runs(codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The ORDER characters that end at each position, packed into 64 bits."""
    out = np.zeros(len(at), np.uint64)
    for k in range(ORDER - 1, -1, -1):
        out = out << np.uint64(16) | codes[at - k]
    return out


def _positions(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all characters that are predicted, and how many each text has."""
    n = np.diff(offsets) - (ORDER - 1)
    return np.arange(n.sum()) + np.repeat(offsets[:-1] + ORDER - 1 - np.concatenate(([0], np.cumsum(n)[:-1])), n), n


def _last(runs: np.ndarray, k: int) -> np.ndarray:
    return runs & np.uint64((1 << 16 * k) - 1)


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


class _Counts:
    """Kneser-Ney counts of one language: for order k, runs, their discounted share and each context's rest."""

    def __init__(self, runs: np.ndarray):
        keys, counts = np.unique(runs, return_counts=True)
        self.runs, self.share, self.contexts, self.rest = {}, {}, {}, {}
        for k in range(ORDER, 0, -1):
            once, twice = (counts == 1).sum(), (counts == 2).sum()
            discount = min(0.95, max(0.1, once / max(1, once + 2 * twice)))
            contexts, of, kinds = np.unique(keys >> np.uint64(16), return_inverse=True, return_counts=True)
            total = np.bincount(of, counts)
            self.runs[k], self.share[k] = keys, (counts - discount) / total[of]
            self.contexts[k], self.rest[k] = contexts, discount * kinds / total
            if k > 1:  # a shorter run counts once for each character seen before it
                keys, counts = np.unique(_last(keys, k - 1), return_counts=True)

    def probability(self, runs: np.ndarray, k: int) -> np.ndarray:
        """Of the last character of each run after the k - 1 before it."""
        if k == 0:
            return np.full(len(runs), 1 / (1 << 16))
        runs = _last(runs, k)
        shorter = self.probability(runs, k - 1)
        at, seen = _find(self.contexts[k], runs >> np.uint64(16))
        out = np.where(seen, self.rest[k][at], 1.0) * shorter
        at, seen = _find(self.runs[k], runs)
        return out + np.where(seen, self.share[k][at], 0.0)


@dataclass(frozen=True)
class Model:
    """Tables of all languages; column j of each belongs to ``languages[j]``."""

    languages: tuple[str, ...]
    runs: dict[int, np.ndarray]
    logs: dict[int, np.ndarray]  # log probability of each run
    contexts: dict[int, np.ndarray]
    rests: dict[int, np.ndarray]  # log weight of the shorter run after each context
    usual: np.ndarray  # cross-entropy of the language's own texts
    spread: np.ndarray  # and how far it varies by character
    slack: np.ndarray  # and by text

    def entropies(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Nats per character of each text in each language, and the number of characters."""
        codes, offsets = _codes(texts)
        at, n = _positions(offsets)
        runs = _runs(codes, at)
        total = np.zeros((len(runs), len(self.languages)), np.float32)
        open_ = np.arange(len(runs))
        for k in range(ORDER, 0, -1):
            part = _last(runs, k)
            where, seen = _find(self.runs[k], part)
            if k == ORDER:
                total = self.logs[k][where]
                total[~seen] = 0
            else:
                total[open_[seen]] += self.logs[k][where[seen]]
            open_, runs = open_[~seen], part[~seen]
            where, seen = _find(self.contexts[k], runs >> np.uint64(16))
            total[open_[seen]] += self.rests[k][where[seen]]
        total[open_] += np.float32(-np.log(1 << 16))
        sums = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(n)
        if len(full):
            sums[full] = np.add.reduceat(total, (np.cumsum(n) - n)[full], axis=0, dtype=np.float64)
        return -sums / np.maximum(n, 1)[:, None], n


def fit(texts: list[str], languages: list[str]) -> Model | None:
    """Models of a sample of labelled texts. Every fifth text of a language sets its limit for rejection instead."""
    names = tuple(sorted(set(languages)))
    if not names:
        return None
    of = np.array([names.index(x) for x in languages])
    counts, kept = [], []
    for j in range(len(names)):
        mine = [texts[i] for i in np.flatnonzero(of == j)]
        used = [t for i, t in enumerate(mine) if i % 5 or len(mine) < 5]
        kept.append([t for i, t in enumerate(mine) if i % 5 == 0])
        codes, offsets = _codes(used)
        counts.append(_Counts(_runs(codes, np.concatenate((_positions(offsets)[0], [ORDER - 1])))))
    runs, logs, contexts, rests = {}, {}, {}, {}
    for k in range(1, ORDER + 1):
        runs[k] = np.unique(np.concatenate([c.runs[k] for c in counts]))
        logs[k] = np.log(np.stack([c.probability(runs[k], k) for c in counts], 1)).astype(np.float32)
        contexts[k] = np.unique(np.concatenate([c.contexts[k] for c in counts]))
        rests[k] = np.zeros((len(contexts[k]), len(names)), np.float32)
        for j, c in enumerate(counts):
            at, seen = _find(c.contexts[k], contexts[k])
            rests[k][seen, j] = np.log(c.rest[k][at[seen]])
    model = Model(names, runs, logs, contexts, rests, *np.zeros((3, len(names))))
    for j, mine in enumerate(kept):
        entropy, n = model.entropies(mine)
        long = n >= 200 if (n >= 200).any() else n > 0
        own = entropy[long, j] if long.any() else np.zeros(1)
        model.usual[j] = own.mean()
        model.slack[j] = max(0.3, 3 * (own.max() - own.mean()))
        model.spread[j] = 2.5  # nats; a character's surprise varies by about this much in any language
    return model


def sample(docs: DataFrame, language: str, text: str, per_language: int, max_chars: int) -> Model | None:
    """Fits on at most ``per_language`` labelled documents of each language, chosen by a hash of their text.

    Of a longer document, ``max_chars`` characters from its first letter on are used, so that the sample is bounded. Only texts
    whose hash is low enough for their language's number of documents are moved; four times as many as needed are expected.
    """
    docs = docs.select(F.col(language).cast("string").alias("lang"), F.col(text).cast("string").alias("text"))
    passage = F.regexp_extract("text", rf"(?s)\p{{L}}.{{0,{max_chars - 1}}}", 0)
    docs = docs.withColumn("text", F.when(F.length("text") > max_chars, passage).otherwise(F.col("text")))
    docs = docs.where(F.col("text").rlike(r"\p{L}") & F.col("lang").isNotNull())
    counts = docs.groupBy("lang").agg((4.0 * per_language / F.count(F.lit(1))).alias("part"))
    docs = docs.withColumn("h", F.xxhash64("text")).join(F.broadcast(counts), "lang").where(F.col("h") / 2.0**64 + 0.5 <= F.col("part"))
    first = Window.partitionBy("lang").orderBy("h", "text")
    rows = docs.withColumn("k", F.row_number().over(first)).where(F.col("k") <= per_language)
    rows = sorted(rows.select("lang", "h", "text").toLocalIterator(), key=lambda r: (r.lang, r.h, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """Adds ``lang_pred``, ``score`` and ``rejected``, replacing columns of these names.

    ``score`` is the winner's share of the likelihood, from 0 to 1. A text that is null or has no
    letter, and any text if nothing was learned, is ``und`` with score 0 and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def guess(texts: pa.Array) -> pa.Array:
        model, out = shared.value, ([], [], [])
        size = np.cumsum(pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(size // (1 << 20), prepend=0)).tolist() if len(size) else []
        for a, b in zip([0, *cuts], [*cuts, len(texts)]):
            if a == b:
                continue
            part = texts[a:b].to_pylist()
            if model is None:
                names, scores, rejected = [UNKNOWN] * (b - a), np.zeros(b - a), np.ones(b - a, bool)
            else:
                entropy, n = model.entropies(part)
                best = entropy.argmin(1)
                least = entropy.min(1)
                scores = 1 / np.exp(-(entropy - least[:, None]) * np.sqrt(np.maximum(n, 1))[:, None]).sum(1)
                limit = model.usual[best] + model.slack[best] + 4 * model.spread[best] / np.sqrt(np.maximum(n, 1))
                none = n == 0
                scores[none] = 0
                rejected = none | (least > limit)
                names = [UNKNOWN if x else model.languages[j] for x, j in zip(none, best)]
            for column, values in zip(out, (names, scores, rejected)):
                column.extend(values)
        kinds = (pa.string(), pa.float64(), pa.bool_())
        return pa.StructArray.from_arrays([pa.array(v, k) for v, k in zip(out, kinds)], ["lang", "score", "rejected"])

    made = F.arrow_udf(tidy(guess), "lang string, score double, rejected boolean")(F.col(text).cast("string"))
    return docs.withColumns({"lang_pred": made["lang"], "score": made["score"], "rejected": made["rejected"]})


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of all documents, chosen by their id, that no model is fitted on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learned(docs: DataFrame, per_language: int = 1000, max_chars: int = 20_000) -> Model | None:
    """The model of all documents that aren't held out."""
    return sample(docs.where(~held_out(F.col("doc_id"))), "lang", "text", per_language, max_chars)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    out = identify(docs, learned(docs)).withColumn("held_out", held_out(F.col("doc_id")))
    return out.select("doc_id", "held_out", "lang_pred", "score", "rejected")
