"""Fill-in-the-middle examples: each text is cut twice and its middle moves to the end.

A model trained on them learns to write what is missing between two passages. Cuts fall between units: lines or words.

All texts of a batch share one wavelet matrix over the classes of their bytes. A rank query counts a class before any
position. The ranks of the classes that end a unit add up to the number of units before a position, so bisection on that sum finds
the end of the k-th unit without listing units. The rank of bytes inside a character turns byte positions into code points.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.memory import tidy
from eventlens.llm.words import utf8

MARKS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
_OTHER, _INSIDE, _SPACE, _LINE = range(4)  # classes: starts a character, continues one, white space, line feed
UNIT_ENDS = {"lines": (_LINE,), "words": (_LINE, _SPACE)}

_class = np.full(256, _OTHER, np.uint8)
_class[0x80:0xC0] = _INSIDE
_class[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = _SPACE
_class[0x0A] = _LINE


class WaveletMatrix:
    """Answers how often a code occurs before a position, one bit of the code at a time."""

    def __init__(self, codes: np.ndarray, bits: int):
        self.ones, self.zeros = [], []
        for bit in reversed(range(bits)):
            on = (codes >> bit & 1).astype(bool)
            self.ones.append(np.concatenate((np.zeros(1, np.int32), np.cumsum(on, dtype=np.int32))))
            self.zeros.append(len(codes) - int(self.ones[-1][-1]))
            codes = np.concatenate((codes[~on], codes[on]))

    def rank(self, code: int, at: np.ndarray) -> np.ndarray:
        """Occurrences of ``code`` before each position."""
        start = 0
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            if code >> (len(self.ones) - 1 - level) & 1:
                start, at = zeros + ones[start], zeros + ones[at]
            else:
                start, at = start - ones[start], at - ones[at]
        return at - start


def _cuts(data: np.ndarray, bounds: np.ndarray, draws: np.ndarray, ends: tuple[int, ...]) -> tuple[np.ndarray, ...]:
    """Units per text, both cuts as byte positions, and code points before and between them."""
    matrix = WaveletMatrix(_class[data], 2)
    start, stop = bounds[:-1], bounds[1:]
    ended = lambda at: sum(matrix.rank(c, at) for c in ends)
    before = ended(start)
    units = ended(stop) - before
    if len(data):
        units = units + ((stop > start) & ~np.isin(_class[data[np.maximum(stop, 1) - 1]], ends))  # the last may lack its end
    picks = np.sort(draws % (units + 1), axis=0)
    cuts = []
    for pick in picks:
        low, high = start.copy(), stop.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            enough = ended(middle) - before >= pick
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        cuts.append(low)
    points = [at - matrix.rank(_INSIDE, at) for at in (start, *cuts)]
    return units, *cuts, points[1] - points[0], points[2] - points[1]


def _runs(bounds: np.ndarray, max_bytes: int = 1 << 22) -> Iterator[tuple[int, int]]:
    """Runs of texts that have about ``max_bytes`` together."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(start + 1, int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1)
        yield start, stop
        start = stop


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 7,
    percent: int = 100,
    suffix_first: int = 50,
    units: str = "lines",
    marks: tuple[str, str, str] = MARKS,
) -> DataFrame:
    """Adds units, form, prefix_chars, middle_chars and output; columns of these names are replaced.

    Cuts, form and order are drawn from a digest of ``seed`` and the row's id, so reruns agree, and rows with the same id and text
    give the same output. A null id is drawn like an empty one. ``percent`` of all texts are cut; of these,
    ``suffix_first`` per cent have the suffix in front (form spm), the others the prefix (psm). A text that is null, empty or holds a mark
    stays as it is (form plain, a null text as an empty one), and its lengths are null. Rows are cut where they lie, without a shuffle.
    """
    if any(a.endswith(b[:k]) for a, b in product(marks, repeat=2) for k in range(1, len(b))) or any(b in a for a, b in permutations(marks, 2)):
        raise ValueError("a mark may neither end as one starts nor hold another")
    ends, (p, s, m) = UNIT_ENDS[units], (x.encode() for x in marks)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]

    def cut(texts: pa.Array, first: pa.Array, second: pa.Array, whether: pa.Array, order: pa.Array) -> pa.Array:
        data, bounds = utf8(texts)
        picks = np.stack((first.to_numpy(), second.to_numpy()))
        moved, spm = whether.to_numpy() % 100 < percent, order.to_numpy() % 100 < suffix_first
        columns, out = [np.zeros((3, 0), np.int64)], []
        for i, j in _runs(bounds):
            part = data[bounds[i] : bounds[j]]
            at = bounds[i : j + 1] - bounds[i]
            n, a, b, prefix, middle = _cuts(part, at, picks[:, i:j], ends)
            columns.append(np.stack((n, prefix, middle)))
            raw = part.tobytes()
            for k, (x, y, u, v) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), a.tolist(), b.tolist())):
                text = raw[x:y]
                if not text or not moved[i + k] or p in text or s in text or m in text:
                    out.append(("plain", text))
                elif spm[i + k]:
                    out.append(("spm", b"".join((s, raw[v:y], p, raw[x:u], m, raw[u:v]))))
                else:
                    out.append(("psm", b"".join((p, raw[x:u], s, raw[v:y], m, raw[u:v]))))
        n, prefix, middle = np.concatenate(columns, axis=1)
        plain = np.array([form == "plain" for form, _ in out], bool)
        return pa.StructArray.from_arrays(
            [
                pa.array(n),
                pa.array([form for form, _ in out], pa.string()),
                pa.array(prefix, mask=plain),
                pa.array(middle, mask=plain),
                pa.array([text for _, text in out], pa.binary()).cast(pa.string()),
            ],
            ["units", "form", "prefix_chars", "middle_chars", "output"],
        )

    kind = "units long, form string, prefix_chars long, middle_chars long, output string"
    made = F.arrow_udf(tidy(cut), kind)(F.col(text_column).cast("string"), *draws)
    return docs.withColumns({name: made[name] for name in ("units", "form", "prefix_chars", "middle_chars", "output")})


def restored(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an output of ``fill_in_middle`` was made from."""
    p, s, m = (rf"\Q{x}\E" for x in marks)
    return (
        F.when(form == "psm", F.regexp_replace(output, f"(?s)^{p}(.*?){s}(.*?){m}(.*)$", "$1$3$2"))
        .when(form == "spm", F.regexp_replace(output, f"(?s)^{s}(.*?){p}(.*?){m}(.*)$", "$2$3$1"))
        .otherwise(output)
    )


def infill_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cuts of every document and digests of its rearranged and restored text, to verify a training set."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return fill_in_middle(docs).select(
        "doc_id",
        F.col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
