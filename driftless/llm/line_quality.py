"""Score the quality of documents from their lines, with a linear-chain conditional random field.

Every line is good or bad. What speaks for either is what its characters and words look like, what
the lines next to it look like, and which label those lines have. The marginal probabilities of the
lines, weighted by length, make up the document's quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftless.llm.languages import is_held_out
from driftless.llm.sequences import Steps, in_parts, sums

# The model is fitted on at most so many documents of each label, none with more lines than this.
FITTED_DOCUMENTS, FITTED_LINES = 2000, 500
PASSES, STEP, SHRINKAGE = 300, 0.1, 1e-3

# Kinds of bytes whose share of a line is a feature; bytes beyond ASCII count as letters.
KINDS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t\r", ",.;:'\"()-", "!?", "|<>{}[]\\/_=+~`^", "*#$%&@"]
KIND_OF_BYTE = np.zeros(256, np.int64)
for _i, _kind in enumerate(KINDS):
    KIND_OF_BYTE[list(_kind.encode())] = _i + 1


class Lines(NamedTuple):
    features: np.ndarray  # one row per line
    weights: np.ndarray  # bytes of each line, and one for its end
    lengths: np.ndarray  # lines of each text, at least one


def cut_lines(texts: pa.Array) -> Lines:
    """The features of every line of each text, and of the lines before and after it."""
    found = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    flat, lengths = found.flatten(), np.diff(found.offsets.to_numpy())
    size = pc.binary_length(flat).to_numpy().astype(np.int64)
    content = np.frombuffer("".join(flat.to_pylist()).encode(), np.uint8)
    kinds = KIND_OF_BYTE[content]
    shares = np.stack([sums(kinds == k + 1, size) for k in range(len(KINDS))], axis=1) / np.maximum(size, 1)[:, None]
    words = pc.split_pattern(flat, " ")
    per_line = np.diff(words.offsets.to_numpy())
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    repeats = np.diff(codes, prepend=-1) == 0
    repeats[(np.cumsum(per_line) - per_line)[per_line > 0]] = False
    own = np.column_stack([np.ones(len(size)), size == 0, np.log1p(size) / 5, shares * 4, sums(repeats, per_line) / np.maximum(per_line, 1) * 4, size / np.maximum(per_line, 1) / 10])
    own[:, -1] = np.minimum(own[:, -1], 3)
    first = np.cumsum(lengths) - lengths
    before, after = np.roll(own, 1, axis=0), np.roll(own, -1, axis=0)
    before[first] = after[first + lengths - 1] = 0  # no line there
    return Lines(np.hstack([own, before, after]), size + 1.0, lengths.astype(np.int64))


class LineModel(NamedTuple):
    weights: np.ndarray  # evidence of each feature that a line is good
    transitions: np.ndarray  # log weight of each label (bad, good) after each
    scale: tuple[float, float]  # from the mean marginal to the document's score

    def marginals(self, lines: Lines, steps: Steps) -> tuple[np.ndarray, np.ndarray]:
        """The probability that each line is good, in step order, and the expected transitions."""
        emitted = np.zeros((len(lines.features), 2))
        emitted[:, 1] = (lines.features @ self.weights)[steps.order]
        forward, backward = emitted.copy(), np.zeros_like(emitted)
        pairs = list(steps.pairs())
        for now, before in pairs:
            forward[now] += np.logaddexp(forward[before, 0, None] + self.transitions[0], forward[before, 1, None] + self.transitions[1])
        for now, before in reversed(pairs):
            ahead = emitted[now] + backward[now]
            backward[before] = np.logaddexp(ahead[:, 0, None] + self.transitions[:, 0], ahead[:, 1, None] + self.transitions[:, 1])
        both = forward + backward
        good = 1 / (1 + np.exp(np.clip(both[:, 0] - both[:, 1], -500, 500)))
        moves = np.zeros((2, 2))
        for now, before in pairs:
            joint = forward[before][:, :, None] + self.transitions + (emitted[now] + backward[now])[:, None, :]
            joint = np.exp(joint - joint.max(axis=(1, 2), keepdims=True))
            moves += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        return good, moves

    def mean_marginal(self, lines: Lines) -> np.ndarray:
        steps = Steps(lines.lengths)
        good = steps.restore(self.marginals(lines, steps)[0])
        return sums(good * lines.weights, lines.lengths) / sums(lines.weights, lines.lengths)

    def score(self, lines: Lines) -> np.ndarray:
        slope, offset = self.scale
        return 1 / (1 + np.exp(-(slope * self.mean_marginal(lines) + offset)))


def fit_lines(texts: pa.Array, labels: np.ndarray) -> LineModel:
    """Fit the chain to documents whose lines all take the document's label, by gradient ascent, and
    then the scale on which a mean marginal becomes a document's score. Without labels of both kinds,
    every line is as good as unknown."""
    # In small parts, as taking a text apart needs many times its size.
    parts = [cut_lines(texts.slice(i, 200)) for i in range(0, max(1, len(texts)), 200)]
    lines = Lines(*(np.concatenate(values) for values in zip(*parts)))
    fresh = LineModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), (4.0, -2.0))
    if len(set(labels.tolist())) < 2:
        return fresh
    steps = Steps(lines.lengths)
    features, target = lines.features[steps.order], np.repeat(labels, lines.lengths)[steps.order].astype(float)
    # Both kinds of documents count alike, however rare one is.
    share = np.where(target > 0, target.mean(), 1 - target.mean())
    balance = 0.5 / share
    observed = np.zeros((2, 2))
    for now, before in steps.pairs():
        np.add.at(observed, (target[before].astype(int), target[now].astype(int)), 1)
    values, momentum, spread = np.zeros(len(fresh.weights) + 4), 0.0, 0.0
    for i in range(1, PASSES + 1):
        model = LineModel(values[:-4], values[-4:].reshape(2, 2), fresh.scale)
        good, moves = model.marginals(lines, steps)
        slope = np.concatenate((features.T @ ((target - good) * balance), (observed - moves).ravel() * 0.1)) / len(good) - SHRINKAGE * values
        momentum, spread = 0.9 * momentum + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values + STEP * (momentum / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    model = LineModel(values[:-4], values[-4:].reshape(2, 2), fresh.scale)
    mean = model.mean_marginal(lines)
    # The best cut on the fitted documents becomes score 0.5; losing a good one counts three times.
    cuts = np.linspace(0.05, 0.95, 91)
    errors = [3 * np.mean((mean < c)[labels == 1]) + np.mean((mean >= c)[labels == 0]) for c in cuts]
    best = cuts[np.isclose(errors, min(errors))].mean()
    return model._replace(scale=(10.0, -10.0 * float(best)))


def learn_quality(docs: DataFrame, labels: DataFrame, documents: int = FITTED_DOCUMENTS, lines: int = FITTED_LINES) -> LineModel:
    """Fit the model to labelled documents (``labels.quality`` 0 or 1; null teaches nothing): up to
    ``documents`` of each label, picked by a hash of the id, each with at most ``lines`` lines."""
    wanted = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    picked = wanted.where("quality = 0").orderBy(order).limit(documents).union(wanted.where("quality = 1").orderBy(order).limit(documents))
    short = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where((F.size(F.split("text", "\n")) <= lines) & (F.length("text") <= 100 * lines))
    rows = short.join(F.broadcast(picked), "doc_id").toArrow().combine_chunks()
    texts = rows.column("text").combine_chunks()
    return fit_lines(texts, rows.column("quality").to_numpy())


def score_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher is better) and ``predicted`` (1 from 0.5 on) for every
    row. A null or empty text is scored as one empty line. Other columns are ignored."""
    held = tuple(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                score = LineModel(*held).score(cut_lines(part.column("text")))
                yield pa.record_batch([part.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, score double, predicted int")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score is 0.5 or more, with all their columns."""
    held = tuple(learn_quality(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in in_parts(batch):
                yield part.filter(pa.array(LineModel(*held).score(cut_lines(part.column("text"))) >= 0.5))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document of ``documents``, learned from labels that are not held out."""
    docs, labels = spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = learn_quality(docs, labels.where(~is_held_out(F.col("doc_id"))))
    return score_quality(docs, model).withColumn("held_out", is_held_out(F.col("doc_id"))).select("doc_id", "held_out", "score", "predicted")
