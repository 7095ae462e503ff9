"""SentencePiece encoding and decoding of whole texts.

A BPE encoding has a property that makes it a table lookup: cut it after any
token and what stands before is the encoding of that prefix. So each prefix of a
text has one last token. An automaton lists the pieces that end at each position.
A piece is the last token there if merging wouldn't have torn it and the last
token of the prefix before it apart. The ids are then read off backwards.

Pieces hold a space mark only in front, so no merge crosses from a word into the
next and each word is encoded once and remembered.
"""

from __future__ import annotations

import codecs
import os
import re
from dataclasses import dataclass
from itertools import chain, groupby
from typing import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.memory import give_back

SPACE = "▁"
_REMEMBERED = 150_000  # words a task keeps the ids of before it starts afresh
_LONG = 40  # longer words are rare and not remembered

codecs.register_error("mark_each_byte", lambda e: ("�", e.start + 1))


@dataclass(frozen=True)
class Pieces:
    """Vocabulary of a SentencePiece BPE model with byte fallback.

    ``texts`` has each id's text, empty for bytes and control pieces; ``scores`` its merge
    priority; ``bytes`` the ids of the 256 single bytes.
    """

    texts: tuple[str, ...]
    scores: tuple[float, ...]
    bytes: tuple[int, ...]
    end: int
    unknown: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        """Reads the model file. Text is taken as it stands, so a model that normalises text is refused."""
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.vocab_size())
        special = [model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i) for i in ids]
        out = cls(
            tuple("" if special[i] else model.id_to_piece(i) for i in ids),
            tuple(model.get_score(i) for i in ids),
            tuple(model.piece_to_id(f"<0x{b:02X}>") for b in range(256)),
            model.eos_id(),
            model.unk_id(),
        )
        for probe in ("ﬁ  á\t x ", "the same words"):
            if Encoder(out).word(SPACE + probe.replace(" ", SPACE)) != model.encode(probe):
                raise ValueError(f"{model_file} is not a BPE model with byte fallback that leaves text unnormalised")
        return out


class Encoder:
    """Encodes texts with one vocabulary, remembering words it has seen."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.id_of = {text: i for i, text in enumerate(pieces.texts) if text}
        self.matches = ahocorasick.Automaton()
        for text, i in self.id_of.items():
            self.matches.add_word(text, (i, len(text)))
        self.matches.make_automaton()
        self.known = {c for text in self.id_of for c in text}
        self.pairs: dict[int, bool] = {}
        self.seen: dict[str, bytes] = {}
        breaks = "".join(c for c in "\n\r\t" if c not in self.known)
        crossing = any(SPACE in text.lstrip(SPACE) for text in self.id_of)
        word = f"{SPACE}*[^{SPACE}{breaks}]+|{SPACE}+" + (f"|[{breaks}]" if breaks else "")
        self.words = re.compile(".+" if crossing else word, re.DOTALL)
        self._trie()
        self._pair_keys, self._pair_fits = np.zeros(0, np.int64), np.zeros(0, bool)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, without an end id, as packed 32-bit integers."""
        split = [self.words.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        seen = self.seen
        new = list(set(chain.from_iterable(split)).difference(seen))
        if len(seen) + len(new) > _REMEMBERED:
            seen = self.seen = {}
            new = list(set(chain.from_iterable(split)))
        short = [w for w in new if len(w) <= _LONG and self.known.issuperset(w)]
        seen.update(zip(short, self._short_words(short)))
        for w in set(new).difference(short):
            seen[w] = np.array(self.word(w), np.int32).tobytes()
        out = [b"".join(map(seen.__getitem__, words)) for words in split]
        for w in new:
            if len(w) > _LONG:
                del seen[w]
        return out

    def merged(self, text: str) -> list[str]:
        """The definition of BPE: join the neighbours whose piece has the best score, leftmost first."""
        parts = list(text)
        while True:
            best, at = None, -1
            for k in range(len(parts) - 1):
                i = self.id_of.get(parts[k] + parts[k + 1])
                if i is not None and (best is None or self.pieces.scores[i] > best):
                    best, at = self.pieces.scores[i], k
            if at < 0:
                return parts
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def fits(self, left: int, right: int) -> bool:
        """Whether two pieces stay whole and apart when their joined text is encoded; left is -1 at a word's start."""
        key = (left + 1) * len(self.pieces.texts) + right
        known = self.pairs.get(key)
        if known is None:
            parts = [self.pieces.texts[i] for i in (left, right) if i >= 0]
            known = self.pairs[key] = self.merged("".join(parts)) == parts
        return known

    def word(self, text: str) -> list[int]:
        """Ids of one word; characters that no piece has become their bytes."""
        if not self.known.issuperset(text):
            out: list[int] = []
            for known, run in _runs(text, self.known):
                out += self.word(run) if known else [self.pieces.bytes[b] for b in run.encode("utf-8", "replace")]
            return out
        last, length = [-1] * (len(text) + 1), [0] * (len(text) + 1)
        for end, (piece, size) in self.matches.iter(text):
            if not length[end + 1] and self.fits(last[end + 1 - size], piece):
                last[end + 1], length[end + 1] = piece, size
        out, at = [], len(text)
        while at:
            out.append(last[at])
            at -= length[at]
        return out[::-1]

    def _trie(self) -> None:
        """The pieces' prefixes as numbered nodes: sorted (node, character) keys lead to the next node."""
        node_of = {"": 0}
        for text in self.id_of:
            for k in range(1, len(text) + 1):
                node_of.setdefault(text[:k], len(node_of))
        steps = sorted((node_of[t[:-1]] << 21 | ord(t[-1]), node) for t, node in node_of.items() if t)
        self._steps, self._next = (np.array(x, np.int64) for x in zip(*steps))
        self._piece = np.full(len(node_of), -1)
        self._piece[[node_of[t] for t in self.id_of]] = list(self.id_of.values())

    def _short_words(self, words: list[str]) -> list[bytes]:
        """``word`` for many short words at once: the prefix tables are filled one position at a time."""
        if not words:
            return []
        size = np.array([len(w) for w in words])
        chars = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), np.uint32).astype(np.int64)
        first = np.cumsum(size + 1) - size - 1  # a prefix that ends before character i has its entry at i
        found = []
        start = np.arange(len(chars))
        node = np.zeros(len(chars), np.int64)
        for k in range(int(size.max())):
            key = node << 21 | chars[start + k]
            at = np.minimum(np.searchsorted(self._steps, key), len(self._steps) - 1)
            on = self._steps[at] == key
            start, node = start[on], self._next[at[on]]
            piece = self._piece[node]
            found.append((start[piece >= 0], np.full(int((piece >= 0).sum()), k + 1), piece[piece >= 0]))
            on = start + k + 1 < len(chars)
            start, node = start[on], node[on]
        start, length, piece = (np.concatenate(x) for x in zip(*found))
        depth = (start - np.repeat(first, size + 1)[start] + length).astype(np.int16)
        order = np.argsort(depth, kind="stable")
        start, length, piece = start[order], length[order], piece[order]
        bounds = np.searchsorted(depth[order], np.arange(1, size.max() + 2))
        last, back = np.full(len(chars), -1), np.zeros(len(chars), np.int64)
        for a, b in zip(bounds[:-1], bounds[1:]):
            fits = self._fit(last[start[a:b]], piece[a:b])
            end = (start[a:b] + length[a:b])[fits]
            last[end], back[end] = piece[a:b][fits], length[a:b][fits]
        at, open_ = first + size, first
        is_end = np.zeros(len(chars), bool)
        while len(at):
            is_end[at] = True
            at = at - back[at]
            at, open_ = at[at > open_], open_[at > open_]
        ids = last[is_end].astype(np.int32).tobytes()
        ends = 4 * np.cumsum(np.add.reduceat(is_end, first))
        return [ids[a:b] for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]

    def _fit(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """``fits`` for many pairs."""
        key = (left + 1) * len(self.pieces.texts) + right
        at = np.searchsorted(self._pair_keys, key)
        new = np.ones(len(key), bool)
        inside = at < len(self._pair_keys)
        new[inside] = self._pair_keys[at[inside]] != key[inside]
        if new.any():
            keys = np.unique(key[new])
            fits = [self.fits(k // len(self.pieces.texts) - 1, k % len(self.pieces.texts)) for k in keys.tolist()]
            to = np.searchsorted(self._pair_keys, keys)
            self._pair_keys, self._pair_fits = np.insert(self._pair_keys, to, keys), np.insert(self._pair_fits, to, fits)
            at = np.searchsorted(self._pair_keys, key)
        return self._pair_fits[at]


def _runs(text: str, known: set[str]) -> list[tuple[bool, str]]:
    """A text cut where characters with pieces and characters without any meet."""
    return [(k, "".join(run)) for k, run in groupby(text, known.__contains__)]


class Decoder:
    """Turns ids back into text, as the library's ``decode`` does."""

    def __init__(self, pieces: Pieces):
        raw = [text.replace(SPACE, " ").encode() for text in pieces.texts]
        for b, i in enumerate(pieces.bytes):
            raw[i] = bytes([b])
        raw[pieces.unknown] = " \u2047 ".encode()
        self.raw = pa.array(raw, pa.large_binary())
        self.silent = {i for i, text in enumerate(raw) if not text}
        self.spaced = {i for i, text in enumerate(pieces.texts) if text.startswith(SPACE)}

    def texts(self, ids: pa.ListArray) -> list[str]:
        """The text of each list of ids; control ids add nothing and the space put before the text goes."""
        bounds = ids.offsets.to_numpy()
        ids = ids.values.to_numpy()
        _, offsets, data = self.raw.take(pa.array(ids)).buffers()
        at = np.frombuffer(offsets, np.int64)[bounds].tolist() if len(ids) else [0] * len(bounds)
        data = data.to_pybytes() if len(ids) else b""
        first = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            while a < b and int(ids[a]) in self.silent:
                a += 1
            first.append(int(ids[a]) if a < b else -1)
        return [
            data[a + (k in self.spaced) : b].decode("utf-8", "mark_each_byte") for k, a, b in zip(first, at[:-1], at[1:])
        ]


_ready: dict[Pieces, tuple[Encoder, Decoder]] = {}


def _coders(pieces: Pieces) -> tuple[Encoder, Decoder]:
    """Tables built once per Python worker."""
    if pieces not in _ready:
        _ready.clear()
        _ready[pieces] = Encoder(pieces), Decoder(pieces)
    return _ready[pieces]


def encode(docs: DataFrame, pieces: Pieces, column: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds each text's ids, ending in the end id, and if ``decoded`` names a column, the text they decode to.

    A null or empty text has the end id only. Columns of these names are replaced; all others stay.
    Rows are encoded where they lie, without a shuffle.
    """
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _coders(shared.value)
        end = np.array([shared.value.end], np.int32).tobytes()
        try:
            for texts in batches:
                lists, back = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
                for k in range(0, len(texts), 500):
                    packed = [x + end for x in encoder.ids([t or "" for t in texts[k : k + 500].to_pylist()])]
                    at = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                    lists.append(pa.ListArray.from_arrays(at, np.frombuffer(b"".join(packed), np.int32)))
                    back.append(pa.array(decoder.texts(lists[-1]) if decoded else [None] * len(packed), pa.string()))
                yield pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(back)], ["ids", "decoded"])
        finally:
            encoder.seen.clear()
            give_back()

    made = F.arrow_udf(coded, "ids array<int>, decoded string")(F.col(column).cast("string"))
    out = {ids: made["ids"]} | ({decoded: made["decoded"]} if decoded else {})
    return docs.withColumns(out)


def decode(tokens: DataFrame, pieces: Pieces, ids: str = "ids", text: str = "text") -> DataFrame:
    """Adds the text that a column of id lists decodes to; a null list gives an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(pieces)

    def texts(lists: pa.Array) -> pa.Array:
        return pa.array(_coders(shared.value)[1].texts(pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32()))), pa.string())

    return tokens.withColumn(text, F.arrow_udf(texts, "string")(F.col(ids).cast("array<int>")))


def default_model() -> str:
    """The BPE model in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to verify a tokenised copy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, Pieces.load(default_model()), decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
