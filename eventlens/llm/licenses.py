"""Licence notices and licence texts inside documents.

Every line, paragraph and whole text is compared with licence templates by the Dice coefficient of their word
pairs. Two sets can only reach the threshold if their sizes are close, so most templates are ruled out by size alone.
Notices inside longer lines and paragraphs are found by windows of each template's length around shared word pairs.

Some licences differ by one word or number. A match therefore also has to name the same kind (such as
"NonCommercial" or "Lesser") and version as its template, and must not be denied ("not released under ...").
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software."""
_MIT_WARRANTY = """ THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_WARRANTY = """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
_GNU = """This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind}General Public
License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_GNU_WARRANTY = """ This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind}General Public License for more details. You should
have received a copy of the GNU {kind}General Public License along with this {work}. If not, see <https://www.gnu.org/licenses/>."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:"""
_BSD_CONDITIONS = """ 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the
copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software
without specific prior written permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR
A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# Versions of the GNU licences, by the words that precede "General Public License".
_GNU_VERSIONS = {"": ("GPL", "program", ("2", "3")), "Lesser ": ("LGPL", "library", ("2.1", "3")), "Affero ": ("AGPL", "program", ("3",))}
# Creative Commons conditions beside attribution, in the order in which licences name them.
_CC_KINDS = {"": "", "-SA": "-ShareAlike", "-NC": "-NonCommercial", "-ND": "-NoDerivatives", "-NC-SA": "-NonCommercial-ShareAlike", "-NC-ND": "-NonCommercial-NoDerivatives"}
_CC_VERSIONS = {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def _gnu() -> dict[str, tuple[str, ...]]:
    """Notices of each GNU licence and version. A notice without a version names the licence alone."""
    out = {}
    for kind, (name, work, versions) in _GNU_VERSIONS.items():
        stated = f"This work is licensed under the GNU {kind}General Public License"
        out[name] = (stated,)
        for version in versions:
            notice = (_GNU.format(kind=kind, work=work, version=version), _GNU_WARRANTY.format(kind=kind, work=work))
            out[f"{name}-{version if '.' in version else version + '.0'}"] = (notice[0], "".join(notice), f"{stated}, version {version}.")
    return out


def _creative_commons() -> dict[str, tuple[str, ...]]:
    stated = "This work is licensed under a Creative Commons Attribution"
    return {
        f"CC-BY{short}-{version}": (f"Licensed under CC BY{short} {version}.", f"{stated}{long} {version} {area} License.", f"Creative Commons Attribution{long} {version}")
        for short, long in _CC_KINDS.items()
        for version, area in _CC_VERSIONS.items()
    }


# Licence identifiers and the wordings that state them.
TEMPLATES: Mapping[str, tuple[str, ...]] = {
    "MIT": (_MIT, _MIT + _MIT_WARRANTY, "Released under the MIT License.", "Licensed under the MIT License."),
    "ISC": (_ISC, _ISC + _ISC_WARRANTY, "Licensed under the ISC License."),
    "Apache-2.0": (_APACHE, "Licensed under the Apache License, Version 2.0.", "Released under the Apache License 2.0."),
    "BSD": (_BSD, _BSD + _BSD_CONDITIONS, "Licensed under the BSD License."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "Unlicense": ("This is free and unencumbered software released into the public domain.",),
    "CC0-1.0": ("This work is dedicated to the public domain under CC0 1.0 Universal.",),
    **_gnu(),
    **_creative_commons(),
}
_word = re.compile(r"\w+")
# Words that tell similar licences apart, with their other spellings.
_KINDS = re.compile(r"\b(?:(non-?commercial|nc)|(share-?alike|sa)|(no-?deriv(?:ative)?s|nd)|(lesser|library general)|(affero))\b")
_VERSION = re.compile(r"\b(?:version|v|licen[sc]e|by|nc|sa|nd|attribution|commercial|noncommercial|alike|sharealike|no-?deriv(?:ative)?s|cc0)[\s.,]*(\d+(?:\.\d+)*)")
_DENIED = re.compile(r"(?:\b(?:not|never|no longer|neither)|n['\u2019]t)\s+(?:\w+\s+){0,2}(?:licen[sc]ed|released|available|distributed|covered|granted|under)\b")


def pairs(text: str) -> frozenset[tuple[str, str]]:
    """Neighbouring words in lower case, without punctuation."""
    words = _word.findall(text.lower())
    return frozenset(zip(words, words[1:]))


def marks(text: str) -> frozenset:
    """The kinds and versions that a notice names. ``3`` and ``3.0`` are the same version."""
    text = text.lower()
    kinds = {m.lastindex for m in _KINDS.finditer(text)}
    return frozenset(kinds | {re.sub(r"(\.0+)+$", "", v) for v in _VERSION.findall(text)})


class Templates:
    """Templates with an index from word pairs, and the sizes that can reach ``least``."""

    def __init__(self, templates: Mapping[str, tuple[str, ...]], least: float):
        self.least = least
        known = [(name, pairs(text), marks(text)) for name, texts in templates.items() for text in texts]
        self.sets = [k for k in known if k[1]]
        # |A| and |B| allow a Dice coefficient of 2 min / (|A| + |B|) at best.
        self.sizes = {n for _, s, _ in self.sets for n in range(int(len(s) * least / (2 - least)), int(len(s) * (2 - least) / least) + 2)}
        self.needs = [max(1, math.ceil(len(s) * least / (2 - least) - 1e-9)) for _, s, _ in self.sets]
        # A text that shares ``need`` pairs has one of any ``size - need + 1``; the rarest ones rule out most texts.
        common = Counter(pair for _, s, _ in self.sets for pair in s)
        self.signs: dict[tuple[str, str], list[int]] = {}
        for k, (_, s, _) in enumerate(self.sets):
            for pair in sorted(s, key=lambda p: (common[p], p))[: len(s) - self.needs[k] + 1]:
                self.signs.setdefault(pair, []).append(k)

    def fits(self, k: int, text: str, start: int, end: int) -> bool:
        """Whether a similar passage names the template's kind and version, and isn't denied."""
        before = re.split(r"[.;:!?\n]", text[max(0, start - 40) : start])[-1]
        return marks(text[start:end]) == self.sets[k][2] and not _DENIED.search((before + text[start:end]).lower())

    def best(self, unit: str, candidates: list[int]) -> tuple[str, float] | None:
        """The most similar template's licence and the coefficient, if it reaches the threshold."""
        found = pairs(unit)
        if len(found) not in self.sizes:
            return None
        scores = [(2 * len(found & self.sets[k][1]) / (len(found) + len(self.sets[k][1])), -k) for k in candidates]
        for score, k in sorted(scores, reverse=True):
            if score < self.least:
                return None
            if self.fits(-k, unit, 0, len(unit)):
                return self.sets[-k][0], score
        return None

    def windows(self, text: str, found: list[tuple[str, str]], candidates: list[int]) -> list[tuple[str, float, int, int]]:
        """(licence, Dice, start, end) of the best windows that don't overlap, each as long as its template."""
        matches = [(score, len(self.sets[k][1]), -first, last, k) for k in candidates for score, first, last in self._similar(found, k)]
        out, places = [], [m.span() for m in _word.finditer(text)] if matches else []
        for score, _, first, last, k in sorted(matches, reverse=True):
            start, end = places[-first][0], places[last][1]
            if all(end <= a or start >= b for _, _, a, b in out) and self.fits(k, text, start, end):
                out.append((self.sets[k][0], score, start, end))
        return out

    def _similar(self, found: list[tuple[str, str]], k: int) -> Iterator[tuple[float, int, int]]:
        """(Dice, first word, last word) of the windows that reach the threshold; the sets are kept up to date as the window moves."""
        known, need = self.sets[k][1], self.needs[k]
        at = [i for i, pair in enumerate(found) if pair in known]
        inside: Counter = Counter()
        shared = start = end = upto = 0
        for i, first in enumerate(at):
            if i + need > len(at) or at[i + need - 1] - first >= len(known):
                continue
            if first >= end:
                inside.clear()
                shared, start, end = 0, first, first
            while end < min(len(found), first + len(known)):
                inside[found[end]] += 1
                shared += inside[found[end]] == 1 and found[end] in known
                end += 1
            while start < first:
                inside[found[start]] -= 1
                if not inside[found[start]]:
                    del inside[found[start]]
                    shared -= found[start] in known
                start += 1
            upto = max(upto, i)
            while upto + 1 < len(at) and at[upto + 1] < end:
                upto += 1
            score = 2 * shared / (len(inside) + len(known))
            if score >= self.least:
                yield score, first, at[upto] + 1

    def scan(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, Dice, start, end) of every matching line, paragraph and text, and of notices elsewhere inside them."""
        words = _word.findall(text.lower())
        found = list(zip(words, words[1:]))
        candidates = sorted({k for pair in found if pair in self.signs for k in self.signs[pair]})
        if not candidates:
            return []
        out, done, at = [], set(), 0
        units = []
        for paragraph in re.split(r"(\n[ \t\r]*\n)", text):
            start = at
            lines = paragraph.split("\n")
            for line in lines:
                units.append((at, line))
                at += len(line) + 1
            at -= 1
            if len(lines) > 1:
                units.append((start, paragraph))
        if len(units) > 1:
            units.append((0, text))
        for start, unit in units:
            match = self.best(unit, candidates) if unit and (start, len(unit)) not in done else None
            done.add((start, len(unit)))
            if match:
                out.append((*match, start, start + len(unit)))
        return out + [m for m in self.windows(text, found, candidates) if all(m[3] <= a or m[2] >= b for _, _, a, b in out)]


def read_templates(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """Complete licence texts from a folder of files named ``<licence>.txt``, to be passed to ``find_licenses`` with or without ``TEMPLATES``.

    Every task holds all templates, so the folder should hold licences only.
    """
    files = spark.read.option("wholetext", True).text(folder).select(F.col("_metadata.file_name"), "value")
    return {name.removesuffix(".txt"): (text,) for name, text in files.orderBy("file_name").collect()}


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES, least: float = 0.8, text: str = "text", out: str = "licenses") -> DataFrame:
    """Adds the licences a text states as (license, dice, start, end), replacing a column ``out``.

    Null and empty texts state none. Places are in characters. Repeated notices are all listed; of templates that
    are equally similar to a passage, the longest counts.
    """
    kind = "array<struct<license:string,dice:double,start:int,end:int>>"
    arrow = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(texts: pa.Array) -> pa.Array:
        known = Templates(templates, least)
        names = ("license", "dice", "start", "end")
        return pa.array([[dict(zip(names, m)) for m in known.scan(t.as_py() or "")] for t in texts], arrow)

    return docs.withColumn(out, F.arrow_udf(scan, kind)(F.col(text).cast("string")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states, for deciding what may be used."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_licenses(docs)
    names = F.array_sort(F.array_distinct(F.transform("licenses", lambda x: x["license"])))
    return found.select("doc_id", names.alias("license_names"), "licenses")
