"""Groups of near-identical documents, found with an LSH forest over MinHash signatures.

Each set of word shingles has 32 signatures of seven minima. Sorted by one of them, documents that share many shingles
stand side by side, and the longer their common prefix, the nearer. Documents with a common prefix of three minima form a region of
that order. A crowded region is divided by longer prefixes, up to all seven minima, until its parts are small. Each
region is searched in two steps:

1. Sketches, one bit or two of each minimum, tell which documents have a partner that may be alike enough. Pairs that differ
   by more than chance allows are left out: one pair in 300,000 of just the required likeness would be. A pair counts only
   in the first order where it shares a region.
2. The texts of these documents meet once more, region by region, and are compared on their full shingle sets, most similar sketches
   first. Documents that are already in one group are not compared, so a region gives fewer links than it has documents.

No step lists pairs. Documents with equal shingle sets are one entry throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.memory import give_back, tidy
from eventlens.llm.storage import stored
from eventlens.llm.words import distinct_sets, mix, shingle_hashes, utf8, word_hashes

ORDERS = 32
SHORT_IDS = 1 << 22  # at most so many numbers tell which texts to fetch
BLOCK = 1024  # regions are divided until they have at most so many entries, or cut into blocks that are compared two by two
_DEPTH = 7  # minima per order: three in the first key, four in the second
_rng = np.random.default_rng(7)
_FACTOR = _rng.integers(0, 1 << 32, ORDERS * _DEPTH, dtype=np.uint32) | np.uint32(1)
_SHIFT = _rng.integers(0, 1 << 32, ORDERS * _DEPTH, dtype=np.uint32)
_SKETCH = ("b1", "b2", "b3", "b4")  # one bit of every minimum
_MORE = ("b5", "b6", "b7", "b8")  # and a second one
_MEMBER = "region long, place int, side int, id long"


def _sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words, offsets = word_hashes(*utf8(texts))
    return distinct_sets(*shingle_hashes(words, offsets, width))


def _runs(*columns: pa.Array, max_bytes: int = 1 << 20) -> Iterator[slice]:
    """Runs of rows whose texts have about ``max_bytes`` together."""
    size = sum(np.diff(utf8(c)[1]) for c in columns)
    at = np.concatenate(([0], np.cumsum(size)))
    start = 0
    while start < len(size):
        stop = max(start + 1, int(np.searchsorted(at, at[start] + max_bytes, "right")) - 1)
        yield slice(start, stop)
        start = stop


def _signatures(texts: pa.Array, width: int) -> pa.Array:
    """Per text: the set's size, two hashes that identify it, and two sort keys per order."""
    out = []
    for run in _runs(texts):
        shingles, ends = _sets(texts[run], width)
        n = np.diff(ends)
        full = np.flatnonzero(n)
        keys = np.zeros((len(n), 2 * ORDERS + len(_SKETCH + _MORE)), np.int64)
        same = np.zeros((2, len(n)), np.uint64)
        if len(full):
            at = ends[full]
            same[0, full] = np.add.reduceat(shingles, at)
            same[1, full] = np.add.reduceat(mix(shingles ^ np.uint64(0x5DEECE66D)), at)
            x = (shingles >> np.uint64(32)).astype(np.uint32)
            minima = np.empty((ORDERS * _DEPTH, len(full)), np.uint64)
            for k in range(len(minima)):
                minima[k] = np.minimum.reduceat(x * _FACTOR[k] + _SHIFT[k], at)
            minima = mix(minima).astype(np.int64)
            bits = np.zeros((len(full), 2, 64 * len(_SKETCH)), bool)
            bits[:, 0, : len(minima)] = (minima < 0).T
            bits[:, 1, : len(minima)] = (minima << 1 < 0).T
            keys[full, 2 * ORDERS :] = np.packbits(bits.reshape(len(full), -1), axis=1).view(np.int64)
            for order in range(ORDERS):
                m = minima[order * _DEPTH : (order + 1) * _DEPTH]
                first, second = np.full(len(full), order), np.zeros(len(full), np.int64)
                for part in m[:3]:
                    first = first << 19 | part & 0x7FFFF
                for part in m[3:]:
                    second = second << 15 | part & 0x7FFF
                keys[full, 2 * order], keys[full, 2 * order + 1] = first, second
        lists = pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * keys.shape[1], keys.ravel())
        columns = [pa.array(n), *(pa.array(s.view(np.int64)) for s in same), lists]
        out.append(pa.StructArray.from_arrays(columns, ["n", "s1", "s2", "keys"]))
    return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n", pa.int64()), ("s1", pa.int64()), ("s2", pa.int64()), ("keys", pa.list_(pa.int64()))]))


def regions(entries: DataFrame) -> DataFrame:
    """Entries (id) by each region that they share with others, its order (place), and the number of blocks it is cut into."""
    orders = F.transform(
        F.sequence(F.lit(0), F.lit(ORDERS - 1)),
        lambda k: F.struct(k.alias("place"), F.col("keys")[2 * k].alias("k1"), F.col("keys")[2 * k + 1].alias("k2")),
    )
    rows = entries.select("id", F.inline(orders))
    sizes = rows.groupBy("k1").agg(F.count("*").alias("size")).where("size > 1")
    shared = stored(rows.join(sizes, "k1"))
    small = shared.where(F.col("size") <= BLOCK).select("id", "place", F.xxhash64("k1").alias("region"), "size")
    # Longer prefixes of crowded regions: the first that few share decides, and it is the same for all who share it.
    depths = F.array(*[F.struct(F.lit(d).alias("depth"), F.shiftright("k2", 15 * (_DEPTH - d)).alias("rest")) for d in range(4, _DEPTH + 1)])
    deeper = shared.where(F.col("size") > BLOCK).select("id", "place", "k1", F.inline(depths))
    deeper = deeper.select("id", "place", "depth", F.xxhash64("k1", "depth", "rest").alias("region"))
    counts = deeper.groupBy("region").agg(F.count("*").alias("size"))
    fits = (F.col("size") <= BLOCK) | (F.col("depth") == _DEPTH)
    first = deeper.join(counts, "region").where(fits).groupBy("id", "place").agg(F.min(F.struct("depth", "region", "size")).alias("r"))
    found = small.unionByName(first.select("id", "place", "r.region", "r.size")).where("size > 1")
    return found.select("id", "place", "region", F.ceil(F.col("size") / BLOCK).cast("int").alias("blocks"))


def _close(rows: dict[str, np.ndarray], percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Pairs of rows of one region that may be ``percent`` per cent alike, and how many minima look different; rows are sorted by region."""
    minima, share = ORDERS * _DEPTH, 0.75 * (1 - percent / 100)  # two bits of different minima are equal in one case of four
    most = minima * share + 4.5 * (minima * share * (1 - share)) ** 0.5
    first, second = (np.stack([rows[c] for c in names], axis=1).view(np.uint64) for names in (_SKETCH, _MORE))
    region, n, side = rows["region"], rows["n"], rows["side"]
    left = np.arange(len(n))
    end = np.searchsorted(region, region, "right")
    step = 1
    while len(left):
        left = left[left + step < end[left]]
        right = left + step
        likely = (100 * np.minimum(n[left], n[right]) >= percent * np.maximum(n[left], n[right])) & ((side[left] != side[right]) | (side[left] == 0))
        x, y = left[likely], right[likely]
        differ = np.bitwise_count((first[x] ^ first[y]) | (second[x] ^ second[y])).sum(1, dtype=np.int64)
        near = differ <= most
        yield x[near], y[near], differ[near]
        step += 1


def _whole_regions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in runs that end where a region does."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        region = batch.column("region").to_numpy()
        cut = int(np.searchsorted(region, region[-1]))  # the last region may go on in the next batch
        if cut or held and held[-1].column("region")[-1].as_py() != region[0]:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)
    give_back()


def _numbers(rows: pa.Table) -> dict[str, np.ndarray]:
    return {c: rows.column(c).to_numpy() for c in rows.column_names if not pa.types.is_nested(rows.schema.field(c).type) and c != "text"}


def _partnered(percent: int):
    """Members of regions that may have a near copy there and share no region with it in an earlier order."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_regions(batches):
            rows = _numbers(table)
            places = table.column("regions").combine_chunks().flatten().to_numpy().reshape(-1, ORDERS)
            partnered = np.zeros(len(table), bool)
            for x, y, _ in _close(rows, percent):
                same = (places[x] == places[y]) & (places[x] != 0)
                new = same.argmax(1) == rows["place"][x]  # the first order in which they share a region
                partnered[x[new]] = partnered[y[new]] = True
            yield from table.select(["region", "place", "side", "id"]).filter(pa.array(partnered)).to_batches()

    return found


def _linked(width: int, percent: int):
    """Links (a, b) that join the members of each region into groups, confirmed on full shingle sets."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_regions(batches):
            rows, sets = _numbers(table), []
            texts = table.column("text").combine_chunks()
            for run in _runs(texts):
                shingles, ends = _sets(texts[run], width)
                sets += np.split(shingles, ends[1:-1])
            close = [np.stack(pairs) for pairs in _close(rows, percent)]
            x, y, differ = np.concatenate(close, axis=1) if close else np.zeros((3, 0), np.int64)
            group, links = np.arange(len(sets)), []
            order = np.argsort(differ, kind="stable")
            for part in np.array_split(order, len(order) // 4096 + 1):
                for i in part[group[x[part]] != group[y[part]]].tolist():
                    a, b = int(x[i]), int(y[i])
                    if group[a] == group[b]:
                        continue
                    both = len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                    if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                        group[group == group[b]] = group[a]
                        links.append((a, b))
            ids = rows["id"]
            a, b = (np.array([ids[link[k]] for link in links], np.int64) for k in (0, 1))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return found


def near_links(entries: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between entries (id, n, keys) of different shingle sets that join all groups; ``texts``: id, text."""
    members = stored(regions(entries))
    where = F.map_from_entries(F.collect_list(F.struct("place", F.hash("region").alias("region"))))
    sketch = [F.col("keys")[2 * ORDERS + k].alias(name) for k, name in enumerate(_SKETCH + _MORE)]
    features = members.groupBy("id").agg(where.alias("where")).join(entries, "id")
    listed = F.transform(F.sequence(F.lit(0), F.lit(ORDERS - 1)), lambda k: F.coalesce(F.try_element_at("where", k), F.lit(0)))
    features = stored(features.select("id", "n", listed.alias("regions"), *sketch))
    own, other = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"), F.col("other")
    dealt = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        F.when(F.col("blocks") == 1, F.col("region")).otherwise(F.xxhash64("region", F.least(own, other), F.greatest(own, other))).alias("region"),
        "place",
        F.when(own == other, 0).when(own < other, 1).otherwise(2).alias("side"),
        "id",
    )
    in_regions = lambda rows: rows.repartition("region").sortWithinPartitions("region")
    partnered = stored(in_regions(dealt.join(features, "id")).mapInArrow(_partnered(percent), _MEMBER))
    # Few documents have a partner. Texts of most others are left out where they are read, by shortened ids; the join on whole ids drops the rest.
    short = F.pmod(F.xxhash64("id"), F.lit(SHORT_IDS)).alias("short")
    texts = texts.select("*", short).join(F.broadcast(partnered.select(short).distinct()), "short", "left_semi").drop("short")
    rows = partnered.join(features.drop("regions"), "id").join(texts, "id")
    return in_regions(rows).mapInArrow(_linked(width, percent), "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """For every id in ``links`` (a, b), the smallest id reachable from it, as (id, component_id).

    Every round hangs each id's neighbours on the smallest one among them, first the larger
    neighbours and then the smaller, until nothing changes. The number of rounds grows with the logarithm of the
    longest chain. A round is aggregations and joins; no group is gathered.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("to")).where("id <> to").distinct())
    size = None
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least(F.min("to"), F.first("id")).alias("least"))
        large = both.join(least, "id").where("to > id").select(F.col("to").alias("id"), F.col("least").alias("to")).distinct()
        least = large.groupBy("id").agg(F.min("to").alias("least"))
        small = large.join(least, "id").select(F.inline(F.array(F.struct("id", F.col("least").alias("to")), F.struct(F.col("to").alias("id"), F.col("least").alias("to")))))
        edges = stored(small.where("id <> to").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("id", "to").cast("decimal(38,0)"))).first()
        if now == size:
            break
        size = now
    roots = edges.select(F.col("to").alias("id"), F.col("to").alias("component_id")).distinct()
    return edges.select("id", F.col("to").alias("component_id")).unionByName(roots)


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles, its group's smallest id, and whether it is that one.

    Returns (``id_column``, n_shingles, component_id, kept). Documents are linked if intersection and union of their sets of
    ``width``-word shingles are at least ``percent`` per cent alike; a text of fewer words is one shingle. A text that is null or has
    no word is linked with nothing. Ids are integers; a row with a null id is its own group, with
    a null component, and is kept. Rows that share an id are in one group.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    made = F.arrow_udf(tidy(lambda texts: _signatures(texts, width)), "n long, s1 long, s2 long, keys array<long>")("text")
    signed = stored(docs.select("id", made.alias("s")).select("id", "s.*"))
    filled = signed.where("n > 0 and id is not null")
    entries = stored(filled.groupBy("n", "s1", "s2").agg(F.min("id").alias("id"), F.min_by("keys", "id").alias("keys")))
    links = components(near_links(entries, docs, width, percent))
    named = entries.join(links, "id", "left").select("n", "s1", "s2", F.coalesce("component_id", "id").alias("component_id"))
    out = signed.drop("keys").join(named, ["n", "s1", "s2"], "left")
    component = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("id"))
    return out.select(
        F.col("id").alias(id_column),
        F.col("n").alias("n_shingles"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-identical documents that each document belongs to, by shingles of four words."""
    return near_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"), width=4)
