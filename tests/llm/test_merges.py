"""Byte-pair encoding of whole texts, against the tokenizers library."""

import random

import pytest
import tokenizers

from eventlens.llm import merges

LETTERS = "aabcdeintheo 's't\t\n\x1c\x85　ΣσΑİéÉÉ中文🙂!?.,123½Ⅷ_-\x00"


@pytest.fixture(scope="module")
def known():
    return merges.Merges.load(merges.default_file())


@pytest.fixture(scope="module")
def library():
    out = tokenizers.Tokenizer.from_file(merges.default_file())
    out.no_truncation()
    out.no_padding()
    return out


def test_lists_of_ids_decode_alone(spark, known, library):
    lists = [[320, 49407, 0], [], None]
    got = merges.decode(spark.createDataFrame([(x,) for x in lists], "ids array<int>"), known).collect()
    assert [r.text for r in got] == [library.decode(x or [], skip_special_tokens=False) for x in lists]


def test_other_tokenizers_are_refused():
    with pytest.raises((ValueError, StopIteration, KeyError)):
        merges.Merges.load(merges.default_file().replace("word_bpe_49k", "byte_bpe_50k"))
