"""Column helpers for text statistics that stay inside Spark's own functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"

# Common words of English, French, German and Spanish.
COMMON_WORDS = (
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "not", "of", "on", "or", "that",
    "the", "this", "to", "was", "with",
    "au", "aux", "avec", "ce", "dans", "de", "des", "du", "elle", "en", "est", "et", "il", "la", "le", "les", "pas",
    "pour", "que", "qui", "sur", "un", "une",
    "auf", "das", "dem", "den", "der", "die", "ein", "eine", "er", "für", "im", "ist", "mit", "nicht", "sich", "sie",
    "und", "von", "zu",
    "como", "con", "del", "el", "es", "las", "lo", "los", "más", "no", "para", "por", "se", "su", "una", "y",
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """Runs of characters other than the space and tab to carriage return, in order."""
    return F.array_remove(F.split(text, SPACES), "")
