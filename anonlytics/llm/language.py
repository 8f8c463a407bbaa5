"""Language identification with interpolated Kneser-Ney character models.

Each language gets a character model in which an n-gram's probability is its discounted share
among the continuations of its context, plus what the discount frees times the probability of
the shorter n-gram. Below the longest n-grams, counts are numbers of distinct characters seen
before the n-gram, not occurrences. The models are stored as arrays sorted by n-gram hash, one
column per language. Contexts end at word starts, so a long text can be scored in pieces.

A text gets the language with the lowest cross-entropy per character. The certainty of a verdict
and the limit for rejecting a text come from labelled texts that took no part in counting. Languages
with few labelled texts set none aside; a text of theirs is rejected if guessing does as well.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 4
DISCOUNT = 0.75
# Labelled texts per language that are used, at most about this many; a fifth of them calibrates.
TRAINING_TEXTS = 1500
# A language with fewer labelled texts than this needs all of them for counting.
CALIBRATED_FROM = 20
# A text is rejected if its entropy is above this multiple of the highest met in calibration.
REJECT_ABOVE = 1.25
UNKNOWN = "und"
_BATCH_CHARS = 1 << 18
_GRAM = [f"c{i}" for i in range(ORDER)]


@functools.cache
def _is_letter() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def grams_of(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' n-grams, one per letter and word end, and where each text's n-grams end.

    An n-gram is a row of code points in lower case. Everything but letters is 0, and so is all
    that lies before the start of the last letter's word.
    """
    lower = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" * ORDER + "\0".join([*lower, ""])).encode("utf-32-le"), dtype="<u4")
    codes = np.where(_is_letter()[codes], codes, 0)
    at = np.flatnonzero((codes[ORDER:] != 0) | (codes[ORDER - 1:-1] != 0)) + ORDER
    columns = [codes[at]]
    inside = np.ones(len(at), dtype=bool)
    for back in range(1, ORDER):
        inside = inside & (codes[at - back] != 0)
        columns.append(np.where(inside, codes[at - back], 0))
    ends = np.searchsorted(at, ORDER + np.cumsum([len(t) + 1 for t in lower]))
    return np.stack(columns[::-1], axis=1), ends


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of code points."""
    hashed = np.full(len(rows), rows.shape[1], dtype=np.uint64)
    for column in rows.T:
        hashed = (hashed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
    return hashed


def distinct_grams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and for each row the position of its equal among them."""
    place, hashes = pd.factorize(hash_rows(grams))
    first = np.empty(len(hashes), dtype=np.int64)
    first[place[::-1]] = np.arange(len(place))[::-1]
    return grams[first], place


@dataclass
class HashedColumns:
    """Values per n-gram hash and language, sorted by hash."""

    hashes: np.ndarray
    values: np.ndarray

    def get(self, hashes: np.ndarray, missing: float) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where((self.hashes[at] == hashes)[:, None], self.values[at], missing)


@dataclass
class LanguageModels:
    """Character models of all languages, with what calibration found."""

    languages: list[str]
    characters: int = 1
    shares: list[HashedColumns] = field(default_factory=list)  # by order, from single characters on
    freed: list[HashedColumns] = field(default_factory=list)
    sharpness: float = 1.0
    highest_entropy: np.ndarray = field(default_factory=lambda: np.array([np.inf]))  # by language, or one for all

    def log_probability(self, grams: np.ndarray) -> np.ndarray:
        """Log-probability of each n-gram's last character after the others, by language."""
        p = np.full((len(grams), len(self.languages)), 1 / self.characters)
        for order, (shares, freed) in enumerate(zip(self.shares, self.freed), start=1):
            gram = grams[:, ORDER - order:]
            p = shares.get(hash_rows(gram), 0.0) + freed.get(hash_rows(gram[:, :-1]), 1.0) * p
        return np.log(p)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Cross-entropy per character of each text by language; NaN for texts without a letter."""
        total, count = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for owners, grams, ends in _gram_batches(texts):
            if len(grams):
                distinct, place = distinct_grams(grams)
                sums = np.vstack([np.zeros(len(self.languages)), np.cumsum(self.log_probability(distinct)[place], axis=0)])
                np.add.at(total, owners, -np.diff(sums[ends], axis=0, prepend=0))
                np.add.at(count, owners, np.diff(ends, prepend=0))
        with np.errstate(invalid="ignore"):
            return total / count[:, None]


def _pieces(text: str) -> Iterator[tuple[str, bool, bool]]:
    """A lower-case text in pieces of bounded size, and whether each starts and ends inside a word.

    Cuts are made between words where possible. A piece that starts inside a word repeats the
    letters before it that its first n-grams need.
    """
    at, inside = 0, False
    while at < len(text):
        end = min(at + _BATCH_CHARS, len(text))
        latest = min(end + _BATCH_CHARS, len(text))
        while end < latest and text[end].isalpha():
            end += 1
        cut = end < len(text) and text[end].isalpha()
        yield text[at - (ORDER - 1) * inside:end], inside, cut
        at, inside = end, cut


def _gram_batches(texts: list[str | None]) -> Iterator[tuple[list[int], np.ndarray, np.ndarray]]:
    """The texts' n-grams in batches of bounded size: each piece's text, the n-grams, and where each piece's end."""
    batch, chars = [], 0

    def grams() -> tuple[list[int], np.ndarray, np.ndarray]:
        owners, pieces, inside, cut = zip(*batch)
        found, ends = grams_of(list(pieces))
        starts, own = np.append(0, ends[:-1]), np.ones(len(found), dtype=bool)
        for i in np.flatnonzero(inside):
            own[starts[i]:starts[i] + ORDER - 1] = False  # counted with the piece before
        own[ends[np.flatnonzero(cut)] - 1] = False  # no word ends there
        return list(owners), found[own], np.append(0, np.cumsum(own))[ends]

    for i, text in enumerate(texts):
        for piece in _pieces((text or "").lower()):
            batch.append((i, *piece))
            chars += len(piece[0])
            if chars >= _BATCH_CHARS:
                yield grams()
                batch, chars = [], 0
    if batch:
        yield grams()


def build_models(counts: pd.DataFrame) -> LanguageModels:
    """Models from the columns ``lang``, ``c0`` ... (an n-gram's code points) and ``count``."""
    models = LanguageModels(sorted(counts["lang"].unique()), characters=counts[_GRAM[-1]].nunique() + 1)
    column = {lang: i for i, lang in enumerate(models.languages)}

    def table(keys: pd.DataFrame, values: pd.Series, missing: float) -> HashedColumns:
        hashes = hash_rows(keys.drop(columns="lang").to_numpy(dtype=np.uint64))
        known, row = np.unique(hashes, return_inverse=True)
        filled = np.full((len(known), len(column)), missing)
        filled[row, keys["lang"].map(column)] = values
        return HashedColumns(known, filled)

    for order in range(ORDER, 0, -1):
        gram = ["lang", *_GRAM[ORDER - order:]]
        context = counts.groupby(gram[:-1])["count"]
        occurrences = context.transform("sum")
        models.shares.insert(0, table(counts[gram], (counts["count"] - DISCOUNT) / occurrences, 0.0))
        freed = (DISCOUNT * context.size() / context.sum()).rename("freed").reset_index()
        models.freed.insert(0, table(freed[gram[:-1]], freed["freed"], 1.0))
        counts = counts.groupby(["lang", *gram[2:]], as_index=False).agg(count=("count", "size"))
    return models


def _certainty(entropies: np.ndarray, sharpness: float) -> np.ndarray:
    """Each language's probability given a text's entropies."""
    odds = np.exp(-sharpness * (entropies - entropies.min(axis=1, keepdims=True)))
    return odds / odds.sum(axis=1, keepdims=True)


def fit_languages(labelled: DataFrame, training_texts: int = TRAINING_TEXTS) -> LanguageModels:
    """Learn a model for each language in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Whole texts are used, of each language about ``training_texts``, picked by hash. Rows
    without text or language are left out; if none are left, the result knows no language.
    """
    labelled = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    texts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    share = {lang: min(1.0, training_texts / n) for lang, n in texts.items()}
    calibrated = [lang for lang, n in texts.items() if n >= CALIBRATED_FROM]
    if not share:
        return LanguageModels([])
    limit = F.create_map(*(F.lit(x) for lang, s in share.items() for x in (lang, int(s * 1_000_000))))
    draw = F.xxhash64("doc_id", "text")
    sample = labelled.where(F.pmod(draw, F.lit(1_000_000)) < limit[F.col("lang")]).withColumn(
        "calibrates", (F.pmod(F.shiftright(draw, 32), F.lit(5)) == 0) & F.col("lang").isin(calibrated))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            for lang, texts in rows.groupby("lang")["text"]:
                for _, grams, _ in _gram_batches(list(texts)):
                    grams, place = distinct_grams(grams)
                    columns = [*grams.T.astype(np.int32), np.bincount(place, minlength=len(grams))]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(grams), pa.string()), *map(pa.array, columns)], ["lang", *_GRAM, "count"])

    counted = sample.where("not calibrates").select("lang", "text").mapInArrow(
        count, "lang string, " + ", ".join(f"{c} int" for c in _GRAM) + ", count long")
    counts = counted.groupBy("lang", *_GRAM).agg(F.sum("count").alias("count")).orderBy("lang", *_GRAM).toPandas()
    if counts.empty:
        return LanguageModels([])
    models = build_models(counts)

    @F.pandas_udf("array<double>")
    def entropies(texts: pd.Series) -> pd.Series:
        return pd.Series(list(models.entropies(list(texts))))

    held = sample.where("calibrates").select("lang", entropies("text").alias("entropies")).toPandas()
    held = held[[lang in models.languages and not np.isnan(e[0]) for lang, e in zip(held["lang"], held["entropies"])]]
    if len(held):
        found = np.stack(held["entropies"])
        truth = [models.languages.index(lang) for lang in held["lang"]]
        fit = lambda s: np.log(_certainty(found, s)[range(len(truth)), truth] + 1e-9).sum()
        models.sharpness = max(2.0 ** np.arange(-2, 7), key=fit)
        highest = REJECT_ABOVE * float(found.min(axis=1).max())
        models.highest_entropy = np.array([highest if lang in calibrated else max(highest, np.log(models.characters))
                                           for lang in models.languages])
    return models


def language_of(text: Column, models: LanguageModels) -> Column:
    """A struct with ``lang_pred``, ``score`` (certainty, 0 to 1), ``entropy`` and ``rejected``.

    A text that is NULL or has no letter gets the language ``und``, score 0 and is rejected. Of
    languages that fit equally well, the first by name wins.
    """

    def identify(texts: pd.Series) -> pd.DataFrame:
        entropies = models.entropies(list(texts)) if models.languages else np.full((len(texts), 1), np.nan)
        known = ~np.isnan(entropies[:, 0])
        entropies = np.nan_to_num(entropies, nan=1e9)
        best, lowest = entropies.argmin(axis=1), entropies.min(axis=1)
        names = np.array(models.languages or [UNKNOWN], dtype=object)
        return pd.DataFrame({
            "lang_pred": np.where(known, names[best], UNKNOWN),
            "score": np.where(known, _certainty(entropies, models.sharpness).max(axis=1), 0.0),
            "entropy": pd.Series(lowest).where(known),
            "rejected": ~known | (lowest > models.highest_entropy.take(best, mode="clip"))})

    # Marked so that a filter on the result does not score the text a second time.
    return F.pandas_udf(identify, "lang_pred string, score double, entropy double, rejected boolean").asNondeterministic()(text)
