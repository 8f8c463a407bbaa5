"""Turning texts into fill-in-the-middle examples.

A text is cut at two of its line boundaries, and its middle is moved to the end, behind markers.
The boundaries of a whole batch of texts are kept as a learned index: straight segments predict a
boundary's offset from its rank, and a stored residual of one byte corrects the prediction exactly.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 7
# Percent of texts that are cut, and percent of those that show the suffix first.
CUT_PERCENT = 100
SUFFIX_FIRST_PERCENT = 50
# How far a segment's prediction may be off.
MAX_ERROR = 127


class RankIndex:
    """Ascending offsets by rank, as straight segments and residuals of at most ``MAX_ERROR``."""

    def __init__(self, offsets: np.ndarray):
        starts = np.zeros(min(1, len(offsets)), dtype=np.int64)
        while True:
            self.starts, lengths = starts, np.diff(starts, append=len(offsets))
            self.first = offsets[starts]
            self.slope = (offsets[starts + lengths - 1] - self.first) / np.maximum(lengths - 1, 1)
            residuals = offsets - self._predict(np.arange(len(offsets)))
            if not len(starts):
                break
            off = np.maximum.reduceat(np.abs(residuals), starts) > MAX_ERROR
            if not off.any():
                break
            starts = np.sort(np.append(starts, starts[off] + lengths[off] // 2))
        self.residuals = residuals.astype(np.int8)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.starts, ranks, side="right") - 1
        return self.first[segment] + np.floor(self.slope[segment] * (ranks - self.starts[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        """The offsets of these ranks."""
        return self._predict(ranks) + self.residuals[ranks]


def _index_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, RankIndex]:
    """All bytes of ``texts``, the rank of each text's start (and of the end), and the offset of each line boundary."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:offsets[-1]]
    after_breaks = offsets[0] + np.flatnonzero(data[offsets[0]:] == ord("\n")) + 1
    boundaries = np.union1d(offsets, after_breaks)
    return data, np.searchsorted(boundaries, offsets), RankIndex(boundaries)


def infill(text: Column, doc_id: Column, seed: int = SEED, cut_percent: int = CUT_PERCENT,
           suffix_first_percent: int = SUFFIX_FIRST_PERCENT) -> Column:
    """A struct with the example made from ``text``: ``n``, ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``n`` counts the text's lines. ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix
    first) or ``plain``: the text as it is, without cuts and with NULL lengths. Empty texts, NULL
    ones included, and texts that already hold a marker are always plain. Where a text is cut
    depends only on ``seed``, ``doc_id`` and its number of lines, so repeated rows give the same
    example; a NULL ``doc_id`` draws as an empty one.
    """

    def examples(texts: pa.Array, ids: pa.Array) -> pa.Array:
        data, ranks, offsets = _index_lines(texts)
        lines = np.diff(ranks)
        digests = b"".join(hashlib.sha256(f"{seed}:{i}".encode()).digest()[:16] for i in ids.to_pylist())
        draws = np.frombuffer(digests, ">u4").reshape(-1, 4).astype(np.int64)
        cuts = np.sort(draws[:, :2] % (lines[:, None] + 1), axis=1)
        places = offsets[np.column_stack([ranks[:-1], ranks[:-1, None] + cuts, ranks[1:]]).ravel()].reshape(-1, 4)
        forms = np.where(draws[:, 3] % 100 < suffix_first_percent, "spm", "psm").astype(object)
        forms[draws[:, 2] % 100 >= cut_percent] = "plain"
        outputs, lengths = [], []
        for i, (start, first, second, end) in enumerate(places.tolist()):
            whole = data[start:end].tobytes().decode()
            if not whole or PREFIX in whole or SUFFIX in whole or MIDDLE in whole:
                forms[i] = "plain"
            if forms[i] == "plain":
                outputs.append(whole)
                lengths.append((None, None))
                continue
            prefix, middle, suffix = (data[a:b].tobytes().decode() for a, b in ((start, first), (first, second), (second, end)))
            lengths.append((len(prefix), len(middle)))
            outputs.append(f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}" if forms[i] == "psm"
                           else f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}")
        prefixes, middles = zip(*lengths) if lengths else ((), ())
        return pa.StructArray.from_arrays(
            [pa.array(lines, pa.int64()), pa.array(forms, pa.string()), pa.array(prefixes, pa.int64()), pa.array(middles, pa.int64()),
             pa.array(outputs, pa.string())], ["n", "form", "prefix_chars", "middle_chars", "output"])

    made = F.arrow_udf(examples, "n long, form string, prefix_chars long, middle_chars long, output string")
    # Marked so that each field taken from the result does not make the example anew.
    return made.asNondeterministic()(F.coalesce(text, F.lit("")), F.coalesce(doc_id.cast("string"), F.lit("")))


def restore(output: Column, form: Column) -> Column:
    """The text from which ``infill`` made ``output``. Each marker occurs once, so parts are found by marker."""
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))
