"""Fill-in-the-middle examples against a plain version that splits each text with a regular expression."""

import hashlib
import random
import re

import numpy as np
import pytest

from eventlens.llm import infill

PATTERNS = {"lines": r"[^\n]*\n|[^\n]+", "words": r"[^\s]*\s|[^\s]+"}


def plain_version(doc_id, text, units):
    text = text or ""
    parts = re.findall(PATTERNS[units], text, re.ASCII)
    digest = hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(parts) + 1), h[1] % (len(parts) + 1)))
    prefix, middle, suffix = "".join(parts[:a]), "".join(parts[a:b]), "".join(parts[b:])
    if not text or any(x in text for x in infill.MARKS):
        return len(parts), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(parts), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(parts), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rank_counts_every_code():
    codes = np.random.default_rng(1).integers(0, 8, 500).astype(np.uint8)
    matrix = infill.WaveletMatrix(codes, 3)
    at = np.arange(501)
    for code in range(8):
        assert (matrix.rank(code, at) == np.concatenate(([0], np.cumsum(codes == code)))).all()
