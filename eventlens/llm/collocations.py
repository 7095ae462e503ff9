"""Phrases whose words stand together more often than chance explains.

Texts are cut into shards, each a sequence of word ids. Phrases grow by a word at a time. Every shard lists its phrases of one length with their
counts, packed into a few rows, and each group of equal phrases is added up. The frequent ones get a number that is the same in all shards.
A phrase one word longer is a pair of such numbers: those of the phrase without its last word and without its first. So
phrases are told apart exactly without moving their texts, which are put together once, from those of the shorter phrases.
Before the next step each shard shrinks to the places of frequent phrases, since a longer phrase holds no others. So a shard
never has to know the others' words, and no list of phrases is sent to all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.llm.memory import give_back
from eventlens.llm.storage import stored
from eventlens.llm.words import mix, utf8, word_hashes

SHARD_BYTES = 1 << 23  # a shard is closed when its texts reach this size
GROUP_PHRASES = 1 << 21  # about as many phrases of all shards are added up together
_BREAKS = b".,;:!?\n\v\f\r"
_lower = np.arange(256, dtype=np.uint8)
_lower[ord("A") : ord("Z") + 1] += 32
_break = np.zeros(256, bool)
_break[list(_BREAKS)] = True
_gap = _break.copy()
_gap[[0x20, 0x09]] = True

_SHARD = "lang string, shard long, n long, words array<string>, ids binary"
_NUMBERED = "shard long, numbers binary, ids binary"
_WORDS = "part long, shard long, keys binary, counts binary, lang string, words array<string>"
_PAIRS = "part long, shard long, keys binary, counts binary"
_COUNTED = "shard long, keys binary, numbers binary, number long, a long"  # a row for a shard, or for a phrase


def _indexed(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Distinct words, and the texts as word ids from 1 on, with a 0 wherever a piece ends."""
    data, bounds = utf8(texts)
    inside = ~_gap[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = bounds[(bounds > 0) & (bounds < len(data))]
    first[edges], last[edges - 1] = inside[edges], inside[edges - 1]
    start, stop = np.flatnonzero(first), np.flatnonzero(last) + 1
    hashes, _ = word_hashes(np.where(inside, data, np.uint8(0x20)), bounds)
    _, one, ids = np.unique(hashes, return_index=True, return_inverse=True)
    raw = _lower[data].tobytes()
    words = pa.array([raw[a:b] for a, b in zip(start[one].tolist(), stop[one].tolist())], pa.binary()).cast(pa.string())
    pieces = np.cumsum(_break[data], dtype=np.int32)[start] + np.searchsorted(bounds, start, "right")
    ends = np.flatnonzero(np.diff(pieces)) + 1
    return words, np.insert(ids.astype(np.int32) + 1, np.append(ends, len(ids)), 0)


def _row(columns: str, *values) -> pa.RecordBatch:
    """One row with the named columns, some of which may be whole arrays."""
    lists = lambda v: pa.ListArray.from_arrays(pa.array([0, len(v)], pa.int32()), v)
    names = [c.split()[0] for c in columns.split(", ")]
    return pa.RecordBatch.from_arrays([lists(v) if isinstance(v, pa.Array) else pa.array([v]) for v in values], names)


def _shards(most: int):
    """One row per language and at most about ``most`` bytes of text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = {}
        size, made = 0, TaskContext.get().partitionId() << 32

        def closed() -> Iterator[pa.RecordBatch]:
            nonlocal size, made
            for lang, parts in held.items():
                words, ids = _indexed(pa.concat_arrays(parts))
                if len(words):
                    yield _row(_SHARD, lang, made, np.count_nonzero(ids), words, ids.tobytes())
                made += 1
            held.clear()
            size = 0

        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text").cast(pa.large_string())
                bounds = utf8(texts)[1]
                start = 0
                while start < len(texts):
                    stop = min(len(texts), int(np.searchsorted(bounds, bounds[start] + most - size)))
                    stop = max(start + 1, stop)
                    held.setdefault(lang, []).append(texts[start:stop])
                    size += int(bounds[stop] - bounds[start])
                    start = stop
                    if size >= most:
                        yield from closed()
        yield from closed()
        give_back()

    return cut


def _packed(numbers: np.ndarray) -> bytes:
    """All first bytes, then all second ones and so on, so that compression finds the zeros of small numbers."""
    return np.ascontiguousarray(numbers, np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpacked(data: pa.Scalar) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data.as_buffer(), np.uint8).reshape(8, -1).T).view(np.uint64)[:, 0]


def _steps(ascending: np.ndarray) -> bytes:
    return _packed(np.diff(ascending, prepend=np.uint64(0)))


def _unstepped(lists: pa.Array) -> list[np.ndarray]:
    return [np.cumsum(_unpacked(steps), dtype=np.uint64) for steps in lists]


def _digests(lang: str, words: pa.Array) -> np.ndarray:
    """A number for each word, the same in every shard of the language, by which words are dealt to groups."""
    return mix(word_hashes(*utf8(words))[0] ^ np.uint64(int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest())))


def _dealt(digests: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """The positions whose digests fall into each of ``parts`` equal ranges, in ascending order."""
    part = ((digests >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=parts)).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        yield int(part[order[a]]), order[a:b]


def _opened(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Each shard's row, its number and its ids."""
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1)
            yield row, row.column("shard")[0].as_py(), np.frombuffer(row.column("ids")[0].as_buffer(), np.int32)


def _pairs(row: pa.RecordBatch, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each place the numbers of the phrases there and one word on, as one number, and whether both are frequent."""
    number = np.append(np.uint64(0), _unpacked(row.column("numbers")[0]))[ids]
    return number[:-1] << np.uint64(32) | number[1:], (ids[:-1] != 0) & (ids[1:] != 0)


def _listed_words(parts: int):
    """Each shard's words with their counts, dealt to ``parts``; a word's key is its id in the shard."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard, ids in _opened(batches):
            lang, words = row.column("lang")[0].as_py(), row.column("words")[0].values
            counts = np.bincount(ids)[1:]
            for part, at in _dealt(_digests(lang, words), parts):
                yield _row(_WORDS, part, shard, _steps(at.astype(np.uint64) + np.uint64(1)), _packed(counts[at]), lang, words.take(pa.array(at)))
        give_back()

    return listed


def _listed_pairs(parts: int):
    """Each shard's phrases one word longer than its ids stand for, with their counts, dealt to ``parts``."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard, ids in _opened(batches):
            keys, whole = _pairs(row, ids)
            keys, counts = np.unique(keys[whole], return_counts=True)
            for part, at in _dealt(mix(keys), parts):
                yield _row(_PAIRS, part, shard, _steps(keys[at]), _packed(counts[at]))
        give_back()

    return listed


def _counted(least: int, parts: int, columns: list[str]):
    """The phrases of one part that occur ``least`` times in all shards together, and for each shard the numbers of those it has."""

    def counted(part: pa.Table) -> pa.Table:
        lists = _unstepped(part.column("keys"))
        phrases, counts = np.concatenate(lists), np.concatenate([_unpacked(c) for c in part.column("counts")]).astype(np.int64)
        if "words" in part.column_names:  # their ids differ between shards, so the texts are compared
            words = pc.list_flatten(part.column("words")).combine_chunks()
            langs = part.column("lang").combine_chunks().dictionary_encode()
            text = words.dictionary_encode()
            phrases = np.repeat(langs.indices.to_numpy().astype(np.int64), [len(k) for k in lists]) * len(text.dictionary) + text.indices.to_numpy()
        order = np.argsort(phrases)
        start = np.flatnonzero(np.append(True, phrases[order[1:]] != phrases[order[:-1]]))
        a = np.add.reduceat(counts[order], start)
        enough = a >= least
        number = (np.cumsum(enough) - 1) * parts + part.column("part")[0].as_py()  # no other part gives the same one
        if int(enough.sum()) * parts >> 32:
            raise ValueError("more than 4 billion frequent phrases of one length")
        given = np.empty(len(order), np.int64)
        given[order] = np.repeat(np.where(enough, number, -1), np.diff(start, append=len(order)))
        one = order[start[enough]]
        found = {"number": number[enough], "a": a[enough]}
        if "words" in part.column_names:
            row = np.repeat(np.arange(len(lists)), [len(k) for k in lists])[one]
            found |= {"lang": part.column("lang").take(pa.array(row)), "phrase": words.take(pa.array(one))}
        else:
            found |= {"left": (phrases[one] >> np.uint64(32)).astype(np.int64), "right": (phrases[one] & np.uint64(0xFFFFFFFF)).astype(np.int64)}
        marks = np.split(given, np.cumsum([len(k) for k in lists])[:-1])
        own = [(shard, _steps(k[m >= 0]), _steps(m[m >= 0].astype(np.uint64))) for shard, k, m in zip(part.column("shard").to_pylist(), lists, marks) if (m >= 0).any()]
        kinds = {"shard": pa.int64(), "keys": pa.binary(), "numbers": pa.binary()}
        told = pa.table({name: pa.array([o[i] for o in own], kind) for i, (name, kind) in enumerate(kinds.items())})
        return pa.concat_tables([pa.table(found), told], promote_options="default").select(columns)

    return counted


def _shrunk(size: int):
    """Shards whose ids stand for frequent phrases of ``size`` words, without those that no longer phrase can hold."""

    def shrunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, shard, ids in _opened(batches):
            here, whole = (ids.astype(np.uint64), ids != 0) if size == 1 else _pairs(row, ids)
            frequent = row.column("frequent")[0].values
            keys, numbers = (np.concatenate(_unstepped(frequent.field(name))) for name in ("keys", "numbers"))
            order = np.argsort(keys)
            keys = keys[order]
            at = np.minimum(np.searchsorted(keys, here), len(keys) - 1)
            found = whole & (keys[at] == here)
            next_too = found[:-1] & found[1:]
            kept = np.append(next_too, False)
            kept[1:] |= next_too
            kept[1:] |= kept[:-1]  # the place behind the last one of a run, which parts it from the next run
            ids = np.where(found, at + 1, 0)[kept].astype(np.int32)
            yield _row(_NUMBERED, shard, _packed(numbers[order]), ids.tobytes())
        give_back()

    return shrunk


def phrase_counts(shards: DataFrame, longest: int, least: int, group_phrases: int = GROUP_PHRASES) -> DataFrame:
    """Every phrase (lang, size, phrase, a) of up to ``longest`` words that occurs at least ``least`` times in its language."""
    found: list[DataFrame] = []
    for size in range(1, longest + 1):
        most = shards.agg(F.sum(F.octet_length("ids")) / 4).first()[0] or 0
        parts = 1 + int(most // group_phrases)
        listed = shards.mapInArrow(_listed_words(parts), _WORDS) if size == 1 else shards.mapInArrow(_listed_pairs(parts), _PAIRS)
        schema = f"{_COUNTED}, lang string, phrase string" if size == 1 else f"{_COUNTED}, left long, right long"
        columns = [c.split()[0] for c in schema.split(", ")]
        counted = stored(listed.groupBy("part").applyInArrow(_counted(least, parts, columns), schema))
        phrases = counted.where("number is not null")
        if size == 1:
            phrases = phrases.withColumn("last", F.col("phrase"))
        else:
            left = found[-1].select(F.col("number").alias("left"), "lang", F.col("phrase").alias("start"))
            right = found[-1].select(F.col("number").alias("right"), "last")
            phrases = phrases.join(left, "left").join(right, "right").withColumn("phrase", F.concat_ws(" ", "start", "last"))
        found.append(stored(phrases.select("lang", F.lit(size).alias("size"), "phrase", "a", "number", "last")))
        if size < longest:
            frequent = counted.where("shard is not null").groupBy("shard").agg(F.collect_list(F.struct("keys", "numbers")).alias("frequent"))
            shards = stored(shards.join(frequent, "shard").mapInArrow(_shrunk(size), _NUMBERED)).where(F.octet_length("ids") > 0)
    return reduce(DataFrame.unionByName, found).select("lang", "size", "phrase", "a")


def _times(*factors: Column) -> Column:
    return reduce(lambda x, y: (x * y).cast("decimal(38,0)"), [f.cast("decimal(19,0)") for f in factors])


def collocations(
    docs: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    longest: int = 5,
    least: int = 100,
    overlap: int = 100,
    top: int = 2000,
    shard_bytes: int = SHARD_BYTES,
    group_phrases: int = GROUP_PHRASES,
) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words, as (lang, rank, phrase, a, l, r, n, score).

    Words are runs of characters other than space and tab, with A-Z in lower case, inside pieces that end at ``.,;:!?`` or a line break. A
    phrase occurs ``a`` times, at least ``least``. The score is 1000 * a * n / (l * r), rounded down, for
    the cut into two parts, occurring l and r times, that gives the lowest one; n is the number of words. A phrase inside a longer one that
    occurs at least ``overlap`` per cent as often is left out. Ties rank the more frequent phrase first, then by bytes.
    A null text has no words, a null language is ``und``, and repeated rows count each time.
    """
    texts = docs.select(F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"), F.col(text_column).cast("string").alias("text"))
    shards = stored(texts.where("text is not null").mapInArrow(_shards(shard_bytes), _SHARD))
    totals = shards.groupBy("lang").agg(F.sum("n").alias("n"))
    counts = phrase_counts(shards, longest, least, group_phrases)

    # A longer phrase is never more frequent than one between it and the shorter one, so a single word more decides.
    part = lambda k: F.call_function("substring_index", F.col("phrase"), F.lit(" "), k)
    longer = counts.where("size > 2").select("lang", F.col("a").alias("more"), F.explode(F.array(part(F.col("size") - 1), part(1 - F.col("size")))).alias("phrase"))
    longer = longer.groupBy("lang", "phrase").agg(F.max("more").alias("more"))
    alone = counts.where("size > 1").join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("more") < overlap * F.col("a"), F.lit(True)))

    cuts = alone.select("lang", "phrase", "a", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.col("k")), "right": part(F.col("k") - F.col("size"))})
    times = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    scored = cuts.join(times("left", "l"), ["lang", "left"]).join(times("right", "r"), ["lang", "right"]).join(totals, "lang")
    scored = scored.withColumns({"above": _times(F.lit(1000), F.col("a"), F.col("n")), "below": _times(F.col("l"), F.col("r"))})
    scored = scored.withColumn("score", F.expr("above div below"))
    best = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "n")).alias("cut")).select("lang", "phrase", "cut.*")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of every language in the documents."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
