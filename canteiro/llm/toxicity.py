"""Score texts for toxicity with a weighted word list.

The list is learned from labelled documents: word beginnings that occur in toxic texts and hardly in
others, by a margin that chance does not explain. A beginning stands for all its endings and compounds. Contexts in which clean texts use a listed word
become exception phrases, and a match inside one does not count.

Before matching, letters that imitate others are folded together: look-alikes of other alphabets, wide
letters, and digits or signs within words. All entries are matched in one pass over a text
(Aho-Corasick). The weights found, by length of the text, are mapped to a probability.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteiro.llm.frames import documents
from canteiro.llm.training import Logistic, held_out, labelled_sample
from canteiro.sources.tables import read_table

#: Labelled documents that a list is learned from, at most.
TRAINING_ROWS = 6_000
SHORTEST, LONGEST = 4, 12

#: Letters of other alphabets that look like Latin ones.
LOOK_ALIKES = dict(
    zip(
        "аеорсухіјѕԁһοαινρκтмнкв",
        "aeopcyxijsdhoaivpktmhkb",
    )
)
#: Digits and signs that stand for letters. ``l`` and ``i`` are folded together, as ``1`` stands for both.
SUBSTITUTES = {"0": "o", "1": "i", "l": "i", "|": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
INVISIBLE = "­​‌‍⁠﻿"


_FOLDED: dict[int, str] = {}


def _folded(c: str) -> str:
    if "\uff01" <= c <= "\uff5e":  # wide forms of ASCII
        c = chr(ord(c) - 0xFEE0)
    c = c.lower()
    c = LOOK_ALIKES.get(c, c)
    c = SUBSTITUTES.get(c, c)
    return "" if c in INVISIBLE else c if c.isalpha() else " "


def fold(text: str) -> str:
    """Folded words, each with a space before it."""
    for c in set(text):
        if ord(c) not in _FOLDED:
            _FOLDED[ord(c)] = _folded(c)
    return " " + text.translate(_FOLDED)


@dataclass(frozen=True)
class Lexicon:
    """Folded word beginnings with weights, phrases that excuse them, and the map to a probability."""

    weights: tuple[tuple[str, float], ...]
    exceptions: tuple[str, ...] = ()
    slope: float = 1.0
    shift: float = -3.0

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.shift + self.slope * np.log1p(density), -30, 30)))


@lru_cache(maxsize=4)
def _automaton(weights: tuple[tuple[str, float], ...], exceptions: tuple[str, ...]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in weights:
        found.add_word(" " + entry, (len(entry) + 1, weight))
    for phrase in exceptions:
        found.add_word(f" {phrase} ", (len(phrase) + 2, 0.0))
    if len(found):
        found.make_automaton()
    return found


def density(text: str, lexicon: Lexicon) -> float:
    """The weights of all matches outside exception phrases, per 1,000 characters."""
    automaton = _automaton(lexicon.weights, lexicon.exceptions)
    if not len(automaton):
        return 0.0
    hits, excused = [], []
    for end, (length, weight) in automaton.iter(fold(text) + " "):
        (hits if weight else excused).append((end - length + 1, end, weight))
    if excused:
        hits = [h for h in hits if not any(a <= h[0] and h[1] <= b for a, b, _ in excused)]
    return 1000 * sum(w for *_, w in hits) / (len(text) + 500)


def _beginnings(words: Sequence[str]) -> set[str]:
    return {w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}


def _kin(text: str, words: set[str]) -> int:
    """Mostly equal for near copies of a text: the least hash among its long words."""
    return min((zlib.crc32(w.encode()) for w in words if len(w) >= 8), default=zlib.crc32(text.encode()))


def learn(rows: Sequence[tuple[str, int]], evidence: float = 22.0, purity: float = 0.9) -> Lexicon:
    """A word list from texts labelled 1 (toxic) or 0. Near copies of a text count once.

    For an entry, at least ``purity`` of the texts with it must be toxic, both kinds weighed alike, and
    the log-likelihood ratio of its counts must reach ``evidence``.
    """
    labels = dict(rows)
    words = {t: set(fold(t).split()) for t in labels}
    toxic: dict[int, set[str]] = {}
    clean: dict[int, set[str]] = {}
    for t, y in labels.items():
        (toxic if y else clean).setdefault(_kin(t, words[t]), set()).update(words[t])
    in_toxic = Counter(b for found in toxic.values() for b in _beginnings(found))
    candidates = {b for b, n in in_toxic.items() if n >= 3}
    in_clean: Counter[str] = Counter()
    seen: dict[str, list[str]] = {}
    for found in clean.values():
        hits = set()
        for w in found:
            if w not in seen:
                seen[w] = [w[:n] for n in range(SHORTEST, min(len(w), LONGEST) + 1) if w[:n] in candidates]
            hits.update(seen[w])
        in_clean.update(hits)
    share = len(toxic) / max(len(toxic) + len(clean), 1)

    def ratio(b: str) -> float:
        t, c = in_toxic[b], in_clean[b]
        rates = t / max(len(toxic), 1), c / max(len(clean), 1)
        if not 0 < share < 1 or rates[0] < purity * sum(rates):
            return 0.0
        return 2 * (t * math.log(t / ((t + c) * share)) + (c * math.log(c / ((t + c) * (1 - share))) if c else 0))

    ratios = {b: ratio(b) for b in candidates}
    chosen: dict[str, float] = {}
    for b in sorted((b for b, r in ratios.items() if r >= evidence), key=lambda b: (-ratios[b], -len(b), b)):
        if not any(b.startswith(o) or o.startswith(b) for o in chosen):
            odds = math.log((in_toxic[b] + 0.5) / (len(toxic) + 1)) - math.log((in_clean[b] + 0.5) / (len(clean) + 1))
            chosen[b] = round(odds, 4)
    weights = tuple(chosen.items())
    phrases: tuple[Counter[str], Counter[str]] = Counter(), Counter()
    entries = tuple(b for b, _ in weights)
    for text, y in labels.items() if entries else ():
        if any(w.startswith(entries) for w in words[text]):
            run = fold(text).split()
            at = [i for i, w in enumerate(run) if w.startswith(entries)]
            phrases[bool(y)].update({" ".join(run[a:b]) for i in at for a, b in ((i, i + 1), (max(i - 1, 0), i + 1), (i, i + 2))})
    exceptions = tuple(sorted(p for p, n in phrases[0].items() if n >= 3 and not phrases[1][p]))
    plain = Lexicon(weights, exceptions)
    x = np.log1p([density(t, plain) for t in labels])[:, None].reshape(-1, 1)
    y = np.array(list(labels.values()), float)
    if not len(y) or not 0 < y.sum() < len(y):
        return plain
    model = Logistic(x, y, ridge=0.01)
    slope = float(model.beta[1] / model.scale[0])
    return Lexicon(weights, exceptions, slope, float(model.beta[0] - slope * model.mean[0]))


def score_texts(docs: DataFrame, lexicon: Lexicon, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and ``score``, from 0 to 1, of every row. A null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([density(t.as_py() or "", lexicon) for t in batch.column(1)], float)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(lexicon.score(found))], ["key", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, score double").withColumnRenamed("key", key)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score and verdict for every document, by a word list learned from the labels."""
    docs = documents(spark, sf_dir).select("doc_id", "text")
    sample = labelled_sample(docs, read_table(spark, sf_dir, "labels"), "toxic", TRAINING_ROWS)
    lexicon = learn([(t or "", int(y > 0)) for t, y in sample.select("text", "label").collect()])
    return score_texts(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
