"""Token ids of whole texts, with each distinct word encoded once per worker.

The vocabulary used here drops white space and never joins characters across it, so a text's
ids are the ids of its words in order. Words repeat, so each worker keeps those it has seen;
a word of Latin letters with closing punctuation is looked up by its lower-case letters.
Texts are split and put together in blocks, with array operations.
The vocabulary file is read on the driver and travels with the tasks.
"""

from __future__ import annotations

import functools
import itertools
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Distinct words kept per worker; beyond it the worker starts afresh.
MAX_WORDS = 1_000_000
# Bytes of text that are split at once (a longer text is split whole).
BLOCK_BYTES = 2 << 20
# Words that the tokenizer gets at once.
_NEW_WORDS = 10_000

_LATIN_WORD = r"^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<rest>[.,;:!?|%&*#$]*)$"


def read_vocabulary(path: str) -> str:
    """The vocabulary file's JSON text."""
    return Path(path).read_text(encoding="utf-8")


class WordTokenizer:
    """Encodes texts to unsigned 32-bit ids."""

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        # Spark runs a task on every core already; threads of the library's own only get in the way.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._forget()

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids = np.empty(0, dtype="<u4")  # of all known words, by number
        self._ends = np.zeros(1, dtype=np.int64)  # word n has the ids from _ends[n] to _ends[n + 1]

    def _learn(self, words: list[str]) -> None:
        ids, lengths = [], []
        for some in itertools.batched(words, _NEW_WORDS):
            for encoded in self._tokenizer.encode_batch_fast(some, add_special_tokens=False):
                ids += encoded.ids
                lengths.append(len(encoded))
        self._numbers.update(zip(words, itertools.count(len(self._numbers))))
        self._ids = np.append(self._ids, np.array(ids, dtype="<u4"))
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(lengths, dtype=np.int64))

    def _numbers_of(self, words: pa.Array) -> np.ndarray:
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self._numbers]:
            self._learn(new)
        return np.fromiter(map(self._numbers.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]

    def _encode_block(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._numbers) > MAX_WORDS:
            self._forget()
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        latin = pc.extract_regex(words.dictionary, _LATIN_WORD)
        letters = pc.coalesce(pc.utf8_lower(pc.struct_field(latin, "letters")), words.dictionary)
        rest = pc.fill_null(pc.struct_field(latin, "rest"), "")
        parts = self._numbers_of(pa.concat_arrays([letters, rest])).reshape(2, -1).T[words.indices.to_numpy()].ravel()
        starts, lengths = self._ends[parts], self._ends[parts + 1] - self._ends[parts]
        ends = np.append(0, np.cumsum(lengths))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], lengths)]
        return np.split(ids, ends[2 * split.offsets.to_numpy()[1:-1]])

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Ids of each text; a missing text has none."""
        texts = pc.fill_null(texts, "")
        block = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // BLOCK_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(block)) + 1), len(texts)]
        for start, end in itertools.pairwise(bounds):
            if end > start:
                yield from self._encode_block(texts[start:end])


@functools.lru_cache(maxsize=2)
def tokenizer_of(vocabulary: str) -> WordTokenizer:
    """This worker's tokenizer for a vocabulary; tasks that follow each other share its words."""
    return WordTokenizer(vocabulary)


def count_tokens(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text (a missing or empty one: 0)."""

    @F.pandas_udf("long")
    def tokens(texts: pd.Series) -> pd.Series:
        encoded = tokenizer_of(vocabulary).encode(pa.array(texts, pa.string(), from_pandas=True))
        return pd.Series([len(ids) for ids in encoded], dtype="int64")

    return tokens(text)
