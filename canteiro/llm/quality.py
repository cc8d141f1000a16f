"""Judge the quality of documents by co-training.

Two classifiers look at different sides of a document: one at its text (its words, how often they repeat, which
kinds of characters follow each other), one at what describes it (language, source, size and layout). Over several rounds each
labels unlabelled documents that it is sure of, and the other learns from them. How high or low a score must be for that is
measured on labelled documents that neither has learned from, so a view that can't tell good from poor teaches nothing. On the
same documents the two scores are then calibrated and combined.

True labels come from a sample of bounded size. Unlabelled documents all take part: their measures are saved once, and in each
round every task sums up what its documents teach, so only sums reach the driver. Together pseudo-labels weigh a tenth of the
true ones, however many they are, and good and poor ones keep their proportion. Scoring takes one pass over the texts without a shuffle.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterable, Iterator
from copy import copy
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from canteiro.llm.frames import documents, saved
from canteiro.llm.training import Logistic, held_out, labelled_sample
from canteiro.llm.words import hash_words, text_bytes
from canteiro.sources.tables import read_table

#: Labelled documents that models are fitted on, at most.
SAMPLE = 4_000
#: What all pseudo-labels together weigh against the true ones. The weaker view's cover few kinds of documents, so they count little.
PSEUDO = 0.1
#: Rows in which the tasks' sums reach the driver.
SUMS = 16
ROUNDS = 4
#: Newton steps in each round. They start near their end.
STEPS = 4
#: A document with a lower probability of being good is rejected.
REJECT = 0.3
#: Of the documents that a view labels, at least this share must get the right label, good and poor ones weighed alike.
SURE = 0.98
#: Hashed values of each tag.
SLOTS = 32
#: Hashed words of a text.
WORD_SLOTS = 64
#: Kinds of characters, see ``_kinds``.
KINDS = 8
#: Measures of a text: seven shares and their logarithms, pairs of kinds, words.
CONTENT = 14 + KINDS**2 + WORD_SLOTS


def _kinds() -> np.ndarray:
    """Per byte: 0 white space, 1 lower case or not ASCII, 2 line end, 3 digit, 4 other sign, 5 full stop, 6 comma, 7 upper case."""
    out = np.ones(256, np.uint8)
    out[:33] = 0
    out[10] = 2
    out[33:48] = out[58:65] = out[91:97] = out[123:128] = 4
    out[48:58] = 3
    out[46], out[44] = 5, 6
    out[65:91] = 7
    return out


_KINDS = _kinds()


def measures(batch: pa.RecordBatch | pa.Table, text: str, tags: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray]:
    """Both views of each row. Null texts count as empty, null tags as a tag of their own."""
    texts = batch.column(text)
    data, offsets = text_bytes(texts)
    words, first, at = hash_words(texts)
    n = len(texts)
    size = np.maximum(np.diff(offsets), 1)
    kind = _KINDS[data]
    after = np.append(kind[1:], np.uint8(0))[: len(kind)]
    after[offsets[1:][np.diff(offsets) > 0] - 1] = 0
    owner = np.repeat(np.arange(n) * KINDS**2, np.diff(offsets))
    pairs = np.bincount(owner + (kind * np.uint8(KINDS) + after), minlength=KINDS**2 * n).reshape(n, KINDS**2)
    kinds = pairs.reshape(n, KINDS, KINDS).sum(axis=2)
    count = np.maximum(np.diff(first), 1)
    doc = np.repeat(np.arange(n, dtype=np.uint64), np.diff(first))
    marked = np.sort(doc << np.uint64(44) | words >> np.uint64(20))
    fresh = np.ones(len(marked), bool)
    fresh[1:] = marked[1:] != marked[:-1]
    distinct = np.bincount((marked[fresh] >> np.uint64(44)).astype(int), minlength=n)
    again = np.zeros(len(words), bool)
    again[1:] = (words[1:] == words[:-1]) & (doc[1:] == doc[:-1])
    repeats = np.bincount(doc[again].astype(int), minlength=n)
    stops = kinds[:, 5] + kinds[:, 6]
    shares = np.column_stack([kinds[:, 7] / size, kinds[:, 4] / size, stops / count, distinct / count, distinct / count**0.75, repeats / count, size / count])
    slots = doc.astype(int) * WORD_SLOTS + (words % np.uint64(WORD_SLOTS)).astype(int)
    used = np.bincount(slots, minlength=WORD_SLOTS * n).reshape(n, WORD_SLOTS)
    content = np.column_stack([shares, np.log(shares + 1e-3), np.log1p(100 * pairs / size[:, None]), np.sqrt(used / count[:, None])])
    context = np.zeros((n, 3 + SLOTS * len(tags)))
    context[:, 0] = np.log(size)
    context[:, 1] = np.log1p(kinds[:, 2])
    context[:, 2] = np.log(size / (kinds[:, 2] + 1))
    for k, tag in enumerate(tags):
        slots = [zlib.crc32(str(v).encode()) % SLOTS for v in batch.column(tag).to_pylist()]
        context[np.arange(n), 3 + SLOTS * k + np.array(slots, int)] = 1
    return content, context


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class Judge:
    """Two views' classifiers and the calibrated combination of their scores."""

    views: list[Logistic]
    joint: Logistic | None

    def score(self, views: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        if self.joint is None:
            return np.ones(len(views[0]))
        return self.joint.score(np.column_stack([_logit(m.score(x)) for m, x in zip(self.views, views)]))


Views = tuple[np.ndarray, np.ndarray]
#: For each view, what poor and then good unlabelled documents teach it: first and second derivatives and the number of documents.
Lessons = list[tuple[np.ndarray, np.ndarray, int]]


@dataclass
class Teacher:
    """A view's classifier that calls documents poor up to the score ``low`` and good from ``high`` on."""

    model: Logistic
    low: float = -1.0
    high: float = 2.0

    @classmethod
    def tested(cls, model: Logistic, view: np.ndarray, y: np.ndarray, sure: float = SURE) -> Teacher:
        """Take the widest limits that keep to ``sure`` on labelled documents. One more error than found is allowed for."""
        scores = model.score(view)
        good, poor, at = np.sort(scores[y == 1]), np.sort(scores[y == 0]), np.unique(scores)
        below = np.searchsorted(poor, at, "right") / len(poor), (np.searchsorted(good, at, "right") + 1) / (len(good) + 1)
        above = 1 - np.searchsorted(good, at) / len(good), (len(poor) - np.searchsorted(poor, at) + 1) / (len(poor) + 1)
        low, high = (at[right >= sure * (right + wrong)] for right, wrong in (below, above))
        return cls(model, low.max(initial=-1.0), high.min(initial=2.0))

    def labels(self, view: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which documents are surely poor, and which are surely good."""
        scores = self.model.score(view)
        return scores <= self.low, scores >= self.high


def lessons(views: Views, teachers: list[Teacher], learners: list[Logistic]) -> Lessons:
    """What each view learns from the documents that the other one is sure of."""
    told = [teacher.labels(view) for teacher, view in zip(teachers, views)]
    return [
        (*learners[k].slopes(views[k][chosen], np.full(chosen.sum(), label)), int(chosen.sum()))
        for k in (0, 1)
        for label, chosen in zip((0.0, 1.0), told[1 - k])
    ]


def co_train(labelled: Views, y: np.ndarray, unlabelled: Views | Callable[[list[Teacher], list[Logistic]], Lessons], rounds: int = ROUNDS) -> Judge:
    """Fit both views. A third of the labelled rows is kept for calibration.

    ``unlabelled`` are measures, or a function that gathers their lessons from wherever they are. Without labels of both kinds the
    judge finds everything good.
    """
    calibration = np.arange(len(y)) % 3 == 0
    if len(set(y[calibration])) < 2 or len(set(y[~calibration])) < 2:
        return Judge([], None)
    gather = unlabelled if callable(unlabelled) else partial(lessons, unlabelled)
    x, known = [view[~calibration] for view in labelled], y[~calibration]
    kept = [view[calibration] for view in labelled]
    views = [Logistic(view, known) for view in x]
    for _ in range(rounds):
        teachers = [Teacher.tested(copy(model), view, y[calibration]) for model, view in zip(views, kept)]
        for _ in range(STEPS):
            taught = gather(teachers, views)
            for k, view in enumerate(views):
                slope, curve = view.slopes(x[k], known)
                for label, (more_slope, more_curve, n) in zip((0, 1), taught[2 * k : 2 * k + 2]):
                    weight = PSEUDO * (known == label).sum() / max(n, 1)
                    slope, curve = slope + weight * more_slope, curve + weight * more_curve
                view.step(slope, curve)
    logits = np.column_stack([_logit(model.score(view)) for model, view in zip(views, kept)])
    return Judge(views, Logistic(logits, y[calibration]))


def _measured(docs: DataFrame, text: str, tags: tuple[str, ...]) -> DataFrame:
    """The measures of every row, with its ``place`` and ``label``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):
                part = batch.slice(lo, 500)
                views = [pa.array([row.tobytes() for row in view.astype("<f4")], pa.binary()) for view in measures(part, text, tags)]
                yield pa.RecordBatch.from_arrays([part.column("place"), part.column("label"), *views], ["place", "label", "content", "context"])

    return docs.select("place", "label", text, *tags).mapInArrow(run, "place bigint, label double, content binary, context binary")


def _views(content: Iterable[bytes], context: Iterable[bytes], tags: tuple[str, ...]) -> Views:
    return tuple(np.frombuffer(b"".join(c), "<f4").reshape(-1, w).astype(float) for c, w in ((content, CONTENT), (context, 3 + SLOTS * len(tags))))


def _gathered(measured: DataFrame, tags: tuple[str, ...], teachers: list[Teacher], learners: list[Logistic]) -> Lessons:
    """The lessons of all measured documents, summed up by the tasks."""

    def add(parts: Iterable[Lessons]) -> Lessons | None:
        total = None
        for part in parts:
            total = part if total is None else [tuple(a + b for a, b in zip(x, y)) for x, y in zip(total, part)]
        return total

    def packed(total: Lessons | None) -> Iterator[pa.RecordBatch]:
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(total)], pa.binary())], ["sums"])

    def teach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(add(lessons(_views(b.column(0).to_pylist(), b.column(1).to_pylist(), tags), teachers, learners) for b in batches if b.num_rows))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from packed(add(pickle.loads(row) for b in batches for row in b.column(0).to_pylist()))

    sums = measured.select("content", "context").mapInArrow(teach, "sums binary").repartition(SUMS).mapInArrow(merge, "sums binary")
    nothing = [(np.zeros(len(m.beta)), np.zeros((len(m.beta),) * 2), 0) for m in learners for _ in (0, 1)]
    return add([nothing, *(pickle.loads(row[0]) for row in sums.collect())])


def train(docs: DataFrame, labels: DataFrame, label: str = "quality", text: str = "text", tags: tuple[str, ...] = ("lang", "source"), most: int = SAMPLE) -> Judge:
    """A judge for ``docs`` from up to about ``most`` labelled documents and all others."""
    place = F.xxhash64("doc_id", F.lit("sample"))
    docs = docs.select("doc_id", text, *tags)
    known = labelled_sample(docs, labels, label, most).withColumns({"place": place, "label": (F.col("label") > 0).cast("double")})
    rows = _measured(known, text, tags).toPandas().sort_values(["place", "content", "context"])
    everything = saved(_measured(docs.withColumns({"place": place, "label": F.lit(0.0)}), text, tags).select("content", "context"))
    return co_train(_views(rows["content"], rows["context"], tags), rows["label"].to_numpy(float), partial(_gathered, everything, tags))


def score_quality(docs: DataFrame, judge: Judge, keep: list[str], text: str = "text", tags: tuple[str, ...] = ("lang", "source"), least: float = 0.0) -> DataFrame:
    """The columns ``keep`` and ``quality_score`` of every row that scores ``least`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, 500):  # few texts at a time, as some are very long
                part = batch.slice(lo, 500)
                scores = judge.score(measures(part, text, tags))
                out = pa.RecordBatch.from_arrays([*[part.column(c) for c in keep], pa.array(scores)], [*keep, "quality_score"])
                yield out.filter(pa.array(scores >= least))

    needed = list(dict.fromkeys([*keep, text, *tags]))
    schema = StructType([*[docs.schema[c] for c in keep], StructField("quality_score", DoubleType())])
    return docs.select(*needed).mapInArrow(run, schema)


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with their columns."""
    return score_quality(docs, train(docs, labels), docs.columns, least=REJECT).drop("quality_score")


def judged_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is good, and whether it is kept."""
    docs = documents(spark, sf_dir)
    judge = train(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, judge, ["doc_id"]).select(
        "doc_id", held_out().alias("held_out"), "quality_score", (F.col("quality_score") >= REJECT).alias("kept")
    )
