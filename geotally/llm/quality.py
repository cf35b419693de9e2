"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. Features of a line and of its neighbours give the
odds for each, and a transition weight for each pair of labels ties lines that
follow each other. The forward-backward algorithm yields the probability that
a line is good given the whole document; a document's quality is the mean over
its lines, weighted by their length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.columns import BatchFunction, texts_of, with_computed
from geotally.llm.storage import hashed_sample
from geotally.llm.wordhash import chunks, words_of

SAMPLE_DOCS = 3000
STEPS, RATE = 150, 0.1

_KINDS = np.zeros((5, 256), np.float32)
_KINDS[0, ord("A") : ord("Z") + 1] = 1
_KINDS[1, ord("a") : ord("z") + 1] = 1
_KINDS[2, ord("0") : ord("9") + 1] = 1
_KINDS[3, [ord(c) for c in ".,;:'\"()-?"]] = 1
_KINDS[4, [ord(c) for c in "!#$%&*+/<=>@[\\]^_`{|}~"]] = 1
N_FEATURES = 3 * (len(_KINDS) + 4) + 1


@dataclass
class LineModel:
    """Weights of the features for a good line, and of each pair of labels (0 bad, 1 good) in a row."""

    features: np.ndarray
    pairs: np.ndarray


def line_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with words of each text: number for each text, length in bytes, and features.

    A line's own features are the shares of capitals, small letters, digits,
    punctuation and other signs among its bytes, the share of words that repeat
    the word before or the word two before, the mean word length and the line's
    length. Those of the line before and after follow, zero where there is none.
    """
    words = words_of(texts)
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    breaks = np.flatnonzero(data == 10)
    line = np.searchsorted(breaks, words.start)
    first = np.flatnonzero(np.diff(line, prepend=-1))
    if not len(first):
        return np.zeros(len(texts), np.int64), np.zeros(0), np.zeros((0, N_FEATURES), np.float32)
    limits = np.append(first[1:], len(line))
    low, high = words.start[first], words.end[limits - 1]
    length, n_words = (high - low).astype(np.float32), limits - first
    bounds = np.stack([low, high], axis=1).ravel()
    shares = [np.add.reduceat(kind[data], bounds)[::2] / length for kind in _KINDS]
    again = np.zeros((2, len(line)), np.float32)
    for back in (1, 2):
        again[back - 1, back:] = (words.hashes[back:] == words.hashes[:-back]) & (line[back:] == line[:-back])
    repeated = [np.add.reduceat(a, first) / n_words for a in again]
    own = np.stack([*shares, *repeated, length / n_words / 10, np.log1p(length) / 8], axis=1).clip(0, 2)
    doc = words.doc[first]
    same = (doc[1:] == doc[:-1])[:, None]
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1] * same, own[1:] * same
    features = np.concatenate([own, before, after, np.ones((len(own), 1))], axis=1).astype(np.float32)
    return np.bincount(doc, minlength=len(texts)), length, features


def _chain(model: LineModel, counts: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each line is good, and expected numbers of label pairs, by forward-backward.

    All documents advance together, the longest first in the order, so step
    ``t`` handles those with more than ``t`` lines.
    """
    odds = np.clip(features @ model.features, -30, 30)
    local = np.stack([1 / (1 + np.exp(odds)), 1 / (1 + np.exp(-odds))], axis=1)
    move = np.exp(model.pairs)
    order = np.argsort(-counts, kind="stable")
    starts = (np.cumsum(counts) - counts)[order]
    active = [int(np.searchsorted(-counts[order], -t)) for t in range(int(counts.max(initial=0)))]
    forward, backward = local.copy(), np.ones_like(local)
    for t, n in enumerate(active):
        at = starts[:n] + t
        if t:
            forward[at] *= forward[at - 1] @ move
        forward[at] /= forward[at].sum(axis=1, keepdims=True)
    pairs = np.zeros((2, 2))
    for t in reversed(range(len(active) - 1)):
        at = starts[: active[t + 1]] + t
        ahead = local[at + 1] * backward[at + 1]
        joint = forward[at][:, :, None] * move * ahead[:, None, :]
        pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        backward[at] = ahead @ move.T
        backward[at] /= backward[at].sum(axis=1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(axis=1), pairs


def train(texts: list[bytes], good: list[int]) -> LineModel:
    """Fit the weights to labelled documents; every line has its document's label."""
    model = LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    counts, _, features = line_features(texts)
    if not len(features):
        return model
    truth = np.repeat(np.asarray(good, float), counts)
    pairs = np.diag([np.maximum(counts - 1, 0)[np.asarray(good) == k].sum() for k in (0, 1)]).astype(float)
    # Each document weighs the same, however many lines it has.
    weight = np.repeat(1 / np.maximum(counts, 1), counts)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in (model.features, model.pairs)]
    for step in range(1, STEPS + 1):
        found, expected = _chain(model, counts, features)
        slopes = (
            features.T @ (weight * (truth - found)) / len(texts) - 1e-4 * model.features,
            (pairs - expected) / max(pairs.sum(), 1) - 1e-2 * model.pairs,
        )
        for w, (m, s), g in zip((model.features, model.pairs), moments, slopes):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            w += RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def fit_quality_model(labelled: DataFrame) -> LineModel:
    """Train on a sample of the rows of ``labelled`` (``doc_id``, ``text``, ``quality`` 0 or 1) without nulls.

    The sample is the ``SAMPLE_DOCS`` rows with the smallest hash of their id,
    so training takes the same time at every size of the corpus.
    """
    usable = labelled.where((F.length("text") > 0) & F.col("quality").isNotNull())
    sample = hashed_sample(usable.select("doc_id", "text", "quality"), SAMPLE_DOCS)
    return train([r["text"].encode() for r in sample], [int(r["quality"]) for r in sample])


def document_scores(model: LineModel, texts: list[bytes]) -> np.ndarray:
    """Length-weighted mean probability of a good line; 0 for texts without words."""
    counts, length, features = line_features(texts)
    doc = np.repeat(np.arange(len(texts)), counts)
    good = _chain(model, counts, features)[0] if len(features) else np.zeros(0)
    total = np.bincount(doc, length, len(texts))
    return np.clip(np.bincount(doc, length * good, len(texts)) / np.maximum(total, 1), 0, 1)


def with_quality(docs: DataFrame, model: LineModel) -> DataFrame:
    """``docs`` with ``score``, the quality of ``text`` from 0 to 1. A null or empty text has none and scores 0.

    A column ``score`` that ``docs`` has already is replaced.
    """

    def start() -> BatchFunction:
        def compute(batch: pa.RecordBatch) -> dict:
            return {"score": np.concatenate([document_scores(model, texts) for _, texts in chunks(texts_of(batch))])}

        return compute

    return with_computed(docs, start, "score double")
