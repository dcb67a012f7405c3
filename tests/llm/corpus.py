"""Helpers for building small synthetic corpora."""

import random
import re

from labelmill.operators.frames import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = ("an", "er", "ti", "on", "ble", "sh", "ou", "ing", "é", "ß")


def documents(spark, rows):
    """Create a DataFrame from texts (using the index as the ID) or tuples of the leading ``SCHEMA`` fields."""
    partial_rows = (
        row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)
    )
    return create_small_dataframe(
        spark, [row + ("en", "site")[len(row) - 2 :] for row in partial_rows], SCHEMA
    )


def collect_by_id(df):
    """Collect the rows into a dict keyed by ``doc_id``."""
    return {row.doc_id: row for row in df.collect()}


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


class ZipfTextGenerator:
    """Generates Zipf-distributed synthetic words, deterministically for a given seed."""

    def __init__(self, seed=0, n_words=3000):
        self.random = random.Random(seed)
        words = (
            "".join(_SYLLABLES[int(digit)] for digit in str(number))
            for number in range(n_words)
        )
        self.vocabulary = list(words)
        self._weights = [1 / (rank + 2) for rank in range(n_words)]

    def words(self, n):
        return self.random.choices(self.vocabulary, self._weights, k=n)

    def text(self, n):
        return " ".join(self.words(n))

    def edited(self, text, n_edits):
        """Return the text with ``n_edits`` random words replaced by unique words."""
        words = text.split(" ")
        for i in self.random.sample(range(len(words)), n_edits):
            words[i] = f"x{self.random.getrandbits(40)}"
        return " ".join(words)
