"""Byte-pair encoding of whole texts into a vocabulary with word ends, and back.

What stands before any token of an encoding is itself the encoding of that prefix. So a word's encoding is known from the
last token of each of its prefixes, and words that start alike share those tokens. Distinct new words are
sorted, which visits their trie depth first: each word keeps the states of the prefix it shares with the word before and
works out only the rest. Encoded words are remembered.

The word's last byte carries the mark of a word's end, which only tokens that end a word have.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.llm.memory import give_back

_REMEMBERED = 300_000  # words a task keeps the ids of before it starts afresh
_LONG = 40  # longer words are rare and not remembered
_END = "\0"  # follows a word's last letter here; no byte is spelled so
_PROBES = ("It's  the Ünïcode\tof 42 words… 中文!!", "é ΑΣ <|endoftext|>x <|startoftext|", "")


@cache
def _assigned(character: str) -> bool:
    return unicodedata.category(character) != "Cn"


def byte_letters() -> list[str]:
    """The letter that stands for each byte in the vocabulary: itself if it prints, else the next free one from 256 on."""
    prints = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = iter(range(256, 512))
    return [chr(b if b in prints else next(rest)) for b in range(256)]


@dataclass(frozen=True)
class Merges:
    """A vocabulary with its merges: ``tokens`` in order of their ids, ``pairs`` in order of priority.

    ``end`` marks a word's end, ``words`` is the pattern of words, ``special`` lists texts that are one token wherever they stand,
    and ``prepare`` is a tokenizer without vocabulary that only splits text into words.
    """

    tokens: tuple[str, ...]
    pairs: tuple[tuple[str, str], ...]
    end: str
    words: str
    special: tuple[str, ...]
    prepare: str

    @classmethod
    def load(cls, tokenizer_file: str) -> Merges:
        """Reads a tokenizer file. One that prepares text in another way than lower case, NFC and single spaces is refused."""
        with open(tokenizer_file, encoding="utf-8") as f:
            read = json.load(f)
        model, special = read["model"], {t["content"]: t["id"] for t in read["added_tokens"]}
        ids = {**model["vocab"], **special}
        out = cls(
            tuple(sorted(ids, key=ids.get)),
            tuple(tuple(p.split(" ") if isinstance(p, str) else p) for p in model["merges"]),
            model["end_of_word_suffix"] or "",
            next(s["pattern"]["Regex"] for s in read["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split"),
            tuple(special),
            json.dumps(read | {"added_tokens": [], "truncation": None, "padding": None, "model": {"type": "BPE", "vocab": {}, "merges": []}}),
        )
        if any(regex.fullmatch(out.words, t) for t in special):
            raise ValueError(f"{tokenizer_file} has a special token that is also a word")
        library = tokenizers.Tokenizer.from_file(tokenizer_file)
        library.no_truncation()
        library.no_padding()
        encoder, decoder = Encoder(out), Decoder(out)
        for probe in _PROBES:
            ids = library.encode(probe, add_special_tokens=False).ids
            got = np.frombuffer(encoder.ids([probe])[0], np.int32).tolist()
            lists = pa.array([ids], pa.list_(pa.int32()))
            if got != ids or decoder.texts(lists).to_pylist() != [library.decode(ids, skip_special_tokens=False)]:
                raise ValueError(f"{tokenizer_file} does not hold a byte-level BPE vocabulary with word ends over lower-case text")
        return out

    @cached_property
    def id_of(self) -> dict[str, int]:
        return {t: i for i, t in enumerate(self.tokens)}


class Encoder:
    """Encodes texts with one vocabulary, remembering words it has seen."""

    def __init__(self, merges: Merges):
        self.merges = merges
        self.letters = byte_letters()
        mark = lambda token: token[: -len(merges.end)] + _END if merges.end and token.endswith(merges.end) and token != merges.end else token
        self.spelled = [mark(t) for t in merges.tokens]
        self.rank = {(mark(a), mark(b)): k for k, (a, b) in enumerate(merges.pairs)}
        self.matches = ahocorasick.Automaton()
        for i, token in enumerate(self.spelled):
            if token not in merges.special:
                self.matches.add_word(token, (i, len(token)))
        self.matches.make_automaton()
        self.pairs: dict[int, bool] = {}
        self.seen: dict[str, bytes] = {}
        self.words = regex.compile(merges.words)
        self.special = re.compile("(" + "|".join(map(re.escape, sorted(merges.special, key=len, reverse=True))) + ")") if merges.special else None
        self.prepare = tokenizers.Tokenizer.from_str(merges.prepare)

    def ids(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts, as packed 32-bit integers."""
        split = [self._split(t) for t in texts]
        new = list(set(chain.from_iterable(split)).difference(self.seen))
        if len(self.seen) + len(new) > _REMEMBERED:
            self.seen = {}
            new = list(set(chain.from_iterable(split)))
        self._encode(new)
        out = [b"".join(map(self.seen.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > _LONG:
                del self.seen[word]
        return out

    def _split(self, text: str) -> list[str]:
        """The text's words in order; a special text is a word of its own, which no other text gives."""
        if self.special is None or not self.special.search(text):
            return self._ordinary(text)
        return [w for k, part in enumerate(self.special.split(text)) for w in ([part] if k % 2 else self._ordinary(part))]

    def _ordinary(self, text: str) -> list[str]:
        """Words of text in lower case and composed form. A sigma at a word's end is like any other."""
        if text.isascii():
            return self.words.findall(text.lower())
        if not (unicodedata.is_normalized("NFC", text) and all(map(_assigned, set(text)))):  # tables of characters differ by age
            parts = self.prepare.pre_tokenizer.pre_tokenize_str(self.prepare.normalizer.normalize_str(text))
            return [bytes(map(self.letters.index, word)).decode() for word, _ in parts]
        return self.words.findall(text.replace("Σ", "σ").lower())

    def _encode(self, words: list[str]) -> None:
        """Visits the trie of ``words`` depth first and remembers each word's ids."""
        special = set(words).intersection(self.merges.special)
        self.seen.update((w, np.int32(self.merges.id_of[w]).tobytes()) for w in special)
        letters, n = self.letters, len(self.merges.tokens)
        spelled = sorted(("".join([letters[b] for b in w.encode("utf-8", "replace")]) + _END, w) for w in words if w not in special)
        before, last, size = "", [-1], [0]  # by depth of the present path: last token of that prefix, and its length
        for text, word in spelled:
            depth = len(os.path.commonprefix((before, text)))
            last[depth + 1 :] = size[depth + 1 :] = [-1] * (len(text) - depth)
            for end, (token, length) in self.matches.iter(text):
                if end >= depth and last[end + 1] < 0:
                    left = last[end + 1 - length]
                    fits = self.pairs.get(left * n + token)
                    if fits or fits is None and self.fits(left, token):
                        last[end + 1], size[end + 1] = token, length
            ids, at = [], len(text)
            while at:
                ids.append(last[at])
                at -= size[at]
            self.seen[word] = np.array(ids[::-1], np.int32).tobytes()
            before = text

    def fits(self, left: int, right: int) -> bool:
        """Whether two tokens stay whole and apart when their joined text is encoded; left is -1 at a word's start."""
        texts = [self.spelled[i] for i in (left, right) if i >= 0]
        known = self.pairs[left * len(self.merges.tokens) + right] = self.merged("".join(texts)) == texts
        return known

    def merged(self, text: str) -> list[str]:
        """The definition of byte-pair encoding: join the neighbours of the best rank, leftmost first."""
        parts = [text[-2:] if c == _END else c for k, c in enumerate(text) if text[k + 1 : k + 2] != _END]
        none = len(self.rank)
        ranks = [self.rank.get(pair, none) for pair in zip(parts, parts[1:])]
        while ranks and (best := min(ranks)) < none:
            k = ranks.index(best)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            a = k - 1 if k else 0
            ranks[a : k + 2] = [self.rank.get(pair, none) for pair in zip(parts[a : k + 1], parts[a + 1 : k + 2])]
        return parts


class Decoder:
    """Turns ids back into text: their tokens with a space between, as the vocabulary spells them."""

    def __init__(self, merges: Merges):
        self.raw = pa.array([f"{t} ".encode() for t in merges.tokens], pa.large_binary())

    def texts(self, ids: pa.ListArray) -> pa.Array:
        bounds = ids.offsets.to_numpy()
        _, offsets, data = self.raw.take(ids.values).buffers()
        if data is None or not len(ids.values):
            return pa.array([""] * len(ids), pa.string())
        at, data = np.frombuffer(offsets, np.int64)[bounds].tolist(), data.to_pybytes()
        return pa.array([data[a : max(a, b - 1)] for a, b in zip(at[:-1], at[1:])], pa.binary()).cast(pa.string())


_ready: dict[Merges, tuple[Encoder, Decoder]] = {}


def _coders(merges: Merges) -> tuple[Encoder, Decoder]:
    """Tables built once per Python worker."""
    if merges not in _ready:
        _ready.clear()
        _ready[merges] = Encoder(merges), Decoder(merges)
    return _ready[merges]


def encode(docs: DataFrame, merges: Merges, column: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds each text's ids and, if ``decoded`` names a column, the text they decode to.

    A null, empty or blank text has no ids. Columns of these names are replaced; all others stay. Rows are
    encoded where they lie, without a shuffle, and rows with the same text get the same ids.
    """
    shared = docs.sparkSession.sparkContext.broadcast(merges)

    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, decoder = _coders(shared.value)
        try:
            for texts in batches:
                lists, back = [pa.array([], pa.list_(pa.int32()))], [pa.array([], pa.string())]
                for k in range(0, len(texts), 500):
                    packed = encoder.ids([t or "" for t in texts[k : k + 500].to_pylist()])
                    at = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
                    lists.append(pa.ListArray.from_arrays(at, np.frombuffer(b"".join(packed), np.int32)))
                    back.append(decoder.texts(lists[-1]) if decoded else pa.nulls(len(packed), pa.string()))
                yield pa.StructArray.from_arrays([pa.concat_arrays(lists), pa.concat_arrays(back)], ["ids", "decoded"])
        finally:
            encoder.seen.clear()
            give_back()

    made = F.arrow_udf(coded, "ids array<int>, decoded string")(F.col(column).cast("string"))
    return docs.withColumns({ids: made["ids"]} | ({decoded: made["decoded"]} if decoded else {}))


def decode(tokens: DataFrame, merges: Merges, ids: str = "ids", text: str = "text") -> DataFrame:
    """Adds the text that a column of id lists decodes to; a null list gives an empty text."""
    shared = tokens.sparkSession.sparkContext.broadcast(merges)

    def texts(lists: pa.Array) -> pa.Array:
        return _coders(shared.value)[1].texts(pa.array([x or [] for x in lists.to_pylist()], pa.list_(pa.int32())))

    return tokens.withColumn(text, F.arrow_udf(texts, "string")(F.col(ids).cast("array<int>")))


def default_file() -> str:
    """The vocabulary with word ends in the folder that the environment names for tokenizers."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document, to verify a tokenised copy."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = encode(docs, Merges.load(default_file()), decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
