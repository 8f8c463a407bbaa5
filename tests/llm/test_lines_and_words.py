"""Repeated lines, infilling and spelling variants against brute-force versions, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from anonlytics.llm import infilling, repeated_lines, spellings

SCHEMA = "doc_id long, text string, n_lines long, kept string, document string"


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in texts], SCHEMA).repartition(3)


def key_of(line: str) -> str:
    return line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)})


def test_shared_lines_stay_only_in_the_last_document(spark):
    rng = random.Random(2)
    pool = [f"shared line number {i} of the pool ÉÀ" for i in range(30)] + ["short", "", "  ", "x" * 19, "y" * 20]
    style = [lambda s: s, str.swapcase, lambda s: f" \t{s}\r", lambda s: s + " "]
    texts = [(i, "\n".join(rng.choice(style)(rng.choice(pool)) for _ in range(rng.randrange(12)))) for i in range(60)]
    texts += [(70, None), (71, ""), (72, "\n\n"), (73, (pool[0] + "\n") * 3000), texts[5], texts[5], (None, pool[1]), (5, pool[2])]
    holders = defaultdict(set)
    for i, text in texts:
        for line in (text or "").split("\n"):
            if len(key_of(line)) >= 20:
                holders[key_of(line)].add(-1 if i is None else i)
    expected = Counter()
    for i, text in texts:
        lines = (text or "").split("\n")
        gone = [len(h := holders.get(key_of(line), ())) >= 3 and max(h) != (-1 if i is None else i) for line in lines]
        left = "\n".join(line for line, g in zip(lines, gone) if not g)
        expected[i, None if text is None else left, len(lines), sum(gone)] += 1
    docs = table(spark, texts)
    found = repeated_lines.drop_repeated_lines(docs)
    assert found.select("document.*").columns == docs.columns
    assert Counter((r["document"]["doc_id"], r["document"]["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()) == expected
    assert sum(n for *_, n in expected) > 100
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).isEmpty()


def plain_example(doc_id, text):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (lines[:a], lines[a:b], lines[b:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_match_plain_cuts_and_can_be_restored(spark):
    rng = random.Random(4)
    odd = [None, "", "\n", "\n\n", "no break", "ends\n", "has <M> inside\nx", "é\n日本\n\U0001F600 x", "a<\n<\nP>\n", "a\r\nb c\x85d\n"]
    texts = list(enumerate(odd * 6))
    texts += [(100 + i, "".join("w" * int(rng.paretovariate(0.6)) + "\n" for _ in range(rng.randrange(400)))[:200_000]) for i in range(40)]
    texts += [(None, "one\ntwo\nthree"), texts[-1], texts[-1]]
    docs = table(spark, texts)
    made = docs.select("doc_id", "text", infilling.infill(F.col("text"), F.col("doc_id")).alias("made"))
    rows = made.withColumn("restored", infilling.restore(F.col("made.output"), F.col("made.form"))).collect()
    assert len(rows) == len(texts) and {r["made"]["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r["made"]) == plain_example(r["doc_id"], r["text"])
        assert r["restored"] == (r["text"] or "")
    assert made.limit(0).isEmpty()


def test_rank_index_is_exact_and_needs_few_segments():
    rng = np.random.default_rng(1)
    steady = np.cumsum(rng.integers(20, 30, 5000))
    uneven = np.cumsum(rng.pareto(0.5, 5000).astype(np.int64) % 10**9 + 1)
    for offsets in (steady, uneven, np.array([0]), np.array([3, 9]), np.empty(0, dtype=np.int64)):
        index = infilling.RankIndex(offsets)
        assert (index[np.arange(len(offsets))] == offsets).all() and index.residuals.dtype == np.int8
    assert len(infilling.RankIndex(steady).starts) < 50


def edit_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


@pytest.mark.parametrize("filter_bytes", [spellings.FILTER_BYTES, 64])
def test_spelling_groups_match_comparing_all_words(spark, filter_bytes):
    rng = random.Random(6)
    stems = ["water", "house", "häuser", "letter", "aaaaa", "straße", "x" * 70, "ÀÉÿ÷×ab", "running"]
    words = []
    for stem in stems:
        for _ in range(14):
            i, c = rng.randrange(len(stem)), rng.choice("abexéß")
            word = rng.choice([stem[:i] + stem[i + 1:], stem[:i] + c + stem[i:], stem[:i] + c + stem[i + 1:]])
            j = rng.randrange(len(word))
            words += [rng.choice([word, word[:j] + word[j + 1:]])] * rng.choice([1, 2, 3, 6, 7, 20])
        words += [stem] * 50
    rng.shuffle(words)
    texts = [(i, "".join(rng.choice([w, w.upper() if w.isascii() else w]) + rng.choice(" 1\n_ж-") for w in words[i::9])) for i in range(9)]
    counts = Counter(w.translate({c: c + 32 for c in range(65, 91)}) for _, t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {w: [v for v in counts if edit_apart(w, v)] for w in counts}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    expected = {}
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        expected[w] = (w, form[w], root, counts[w], len(near[w]), counts.get(form[w]))
    assert len(set(r[2] for r in expected.values())) < len(expected) / 2 and any(r[1] not in (None, r[2]) for r in expected.values())
    docs = table(spark, texts + [(90, None), (91, "")])
    found = spellings.group_spellings(docs, filter_bytes=filter_bytes).collect()
    assert len(found) == len(expected) and {r["word"]: tuple(r) for r in found} == expected


def test_no_texts_give_no_words(spark):
    assert spellings.group_spellings(table(spark, [(1, None)]).limit(0)).isEmpty()


def test_long_texts_are_split_between_words(monkeypatch):
    text = "Some longer WORDS, Überall und straßen; " * 50
    whole = [w for some in spellings.words_of(text.encode()) for w in some]
    monkeypatch.setattr(spellings, "_BLOCK_CHARS", 7)
    assert [w for some in spellings.words_of(text.encode()) for w in some] == whole and len(whole) == 200
