"""Quality verdicts for documents: plain rules first, then gradient-boosted trees over text statistics.

The trees are fitted on a bounded sample of labelled documents and flattened into node arrays,
so a whole batch of documents walks down all trees at once. Some statistics may only lower a
document's score as they grow (more symbols never make a text better); such monotonic limits are
kept while growing the trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from anonlytics.llm.words import word_blocks
from anonlytics.settings import new_job_dir
from anonlytics.sources.sinks import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
# Labelled documents used for fitting, at most about this many.
TRAINING_ROWS = 20_000
# A document is kept from this estimated probability of good quality on.
MIN_SCORE = 0.5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct_words")
# Feature -> direction in which the score may move as the feature grows (0: either way).
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "duplicate_line_share": -1,
            "repeated_word_share": -1, "distinct_word_share": 0}


def count_text(text: bytes | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one UTF-8 text (None: no words)."""
    text = text or b""
    numbers: dict[bytes, int] = {}
    ids = [np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
           for words in word_blocks(text)]
    ids = np.concatenate(ids) if ids else np.empty(0, np.int64)
    repeated = 0
    if len(ids) > WINDOW_WORDS:
        windows = ids[: 1 - WINDOW_WORDS]
        for i in range(1, WINDOW_WORDS):  # number the windows one word longer each time
            windows = np.unique(windows * len(numbers) + ids[i: len(ids) - WINDOW_WORDS + 1 + i], return_inverse=True)[1]
        twice = np.bincount(windows)[windows] > 1
        covered = np.zeros(len(ids), dtype=bool)
        for i in range(WINDOW_WORDS):
            covered[i: len(twice) + i] |= twice
        repeated = int(covered.sum())
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    spaces = len(text) - len(text.translate(None, b" \t\n\v\f\r"))
    chars = len(text.decode("utf-8", "replace"))
    symbols = len(text) - len(text.translate(None, SYMBOLS))
    return len(ids), chars - spaces, symbols, len(lines) - len(set(lines)), repeated, len(lines), len(numbers)


def features(counts: pd.DataFrame) -> np.ndarray:
    """One row of ``FEATURES`` for each row of ``COUNTS``."""
    words, lines = counts["n_words"].clip(lower=1), counts["n_lines"].clip(lower=1)
    return np.column_stack([
        np.log1p(counts["n_words"]), counts["word_chars"] / words, counts["n_symbols"] / words,
        counts["n_dup_lines"] / lines, counts["n_repeat_words"] / words, counts["n_distinct_words"] / words])


@dataclass
class BoostedTrees:
    """Trees of one depth as arrays: node i of a tree has the children 2i + 1 and 2i + 2."""

    start: float
    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # (trees, inner nodes)
    leaf: np.ndarray  # (trees, leaves)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Estimated probability of good quality for each row of ``x``."""
        total, rows = np.full(len(x), self.start), np.arange(len(x))
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < len(feature):
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def _best_split(bins, gradient, hessian, edges, directions, low, high, smoothing=1.0):
    """(gain, feature, bin, left value, right value) of the best split that keeps the directions."""
    best = (1e-6, 0, len(edges[0]), None, None)
    value = lambda g, h: np.clip(-g / (h + smoothing), low, high)
    worth = lambda g, h, v: -(g * v + (h + smoothing) * v * v / 2)
    g_all, h_all = gradient.sum(), hessian.sum()
    whole = worth(g_all, h_all, value(g_all, h_all))
    for f, direction in enumerate(directions):
        g = np.cumsum(np.bincount(bins[:, f], gradient, len(edges[f]) + 1))[:-1]
        h = np.cumsum(np.bincount(bins[:, f], hessian, len(edges[f]) + 1))[:-1]
        left, right = value(g, h), value(g_all - g, h_all - h)
        gain = worth(g, h, left) + worth(g_all - g, h_all - h, right) - whole
        gain[(direction * (right - left) < 0) | (h < 1) | (h_all - h < 1)] = -np.inf
        if len(gain) and gain.max() > best[0]:
            k = int(gain.argmax())
            best = (gain[k], f, k, left[k], right[k])
    return best


def fit_trees(x: np.ndarray, good: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 64) -> BoostedTrees:
    """Fit trees to the labels ``good`` (0 or 1) by gradient boosting on the logistic loss.

    A node passes bounds on to its children, so that a feature with a direction moves the score
    only that way. Without rows, or with labels of one kind, all documents get that kind's score.
    """
    inner = 2 ** depth - 1
    share = (good.sum() + 1) / (len(good) + 1) if len(good) else 1.0
    start = float(np.log(min(share, 1 - 1e-6) / max(1 - share, 1e-6)))
    if len(np.unique(good)) < 2:
        return BoostedTrees(start, *(np.empty((0, n)) for n in (inner, inner, inner + 1)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in x.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, x.T)])
    feature, threshold = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf, total = np.zeros((trees, inner + 1)), np.full(len(x), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        gradient, hessian = p - good, p * (1 - p)
        nodes = {0: (np.arange(len(x)), -np.inf, np.inf, 0.0)}
        for node in range(inner):
            rows, low, high, stay = nodes[node]
            gain, f, k, left, right = _best_split(binned[rows], gradient[rows], hessian[rows], edges, directions, low, high)
            if left is None:
                nodes[2 * node + 1], nodes[2 * node + 2] = nodes[node], (rows[:0], low, high, stay)
                continue
            feature[t, node], threshold[t, node] = f, edges[f][k]
            middle, goes_right = (left + right) / 2, binned[rows, f] > k
            bounds = {0: (low, high, low, high), 1: (low, middle, middle, high), -1: (middle, high, low, middle)}[directions[f]]
            nodes[2 * node + 1] = (rows[~goes_right], *bounds[:2], left)
            nodes[2 * node + 2] = (rows[goes_right], *bounds[2:], right)
        for i in range(inner + 1):
            rows, _, _, value = nodes[inner + i]
            leaf[t, i] = rate * value
            total[rows] += leaf[t, i]
    return BoostedTrees(start, feature, threshold, leaf)


def judge_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Statistics and a verdict for each row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``, ``labels`` needs ``doc_id`` and ``quality`` (1: good,
    0: bad, NULL: unknown); other columns are ignored. Returns ``doc_id``, the ``COUNTS``,
    ``base_failed`` (under 50 words, or over half of the words in repeated passages), ``kept``
    and ``score``. A NULL or empty text has no words and fails. A NULL ``doc_id`` is judged like any
    other but never used for fitting; repeated rows get the same verdict. Without labels, the plain
    rules alone decide. An empty table gives no rows.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([count_text(t.as_py()) for t in batch["text"]], dtype=np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, found.T)], ["doc_id", *COUNTS])

    counts = materialize(
        docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        .mapInArrow(count, f"doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS)),
        new_job_dir(spark, "text_statistics"))

    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    share = min(1.0, training_rows / max(1, known.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000)
    sample = counts.join(known.where(picked), "doc_id").select("quality", *COUNTS).limit(2 * training_rows).toPandas()
    sample = sample.sort_values(sample.columns.tolist())
    model = spark.sparkContext.broadcast(
        fit_trees(features(sample), sample["quality"].to_numpy(dtype=float), list(FEATURES.values())))

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(model.value.score(features(rows)))

    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        counts.withColumn("base_failed", failed)
        .withColumn("score", score(F.struct(*COUNTS)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= MIN_SCORE))
        .select("doc_id", *COUNTS[:5], "base_failed", "kept", "score", *COUNTS[5:])
    )
