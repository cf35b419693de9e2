"""Scoring texts with a hashed maximum-entropy language model.

The probability of a word is that of its class given the words before, times
that of the word within its class. The most frequent words are classes of their
own; the others are classed by their last letters. The class comes from a
maximum-entropy model: hashed features of the context (the word before, the
classes of the two words before, and, skipping words, the second and the third
word back) add weights to each class. The share of a word in its class is its
smoothed relative frequency, which is what maximum entropy gives for a model
whose only feature is the class.

Every task updates the weights by gradient steps over its share of the training
texts, and the results are averaged. Word counts cover all training texts. They
stay dealt over the cluster: to score a block of documents, the counts of the
block's distinct words are fetched from where they lie.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geotally.llm.packed import PACKED, deal, dealt, number_of_parts, parts
from geotally.llm.storage import partitions, stored
from geotally.llm.wordhash import chunks, mix, words_of

TOP, SHAPES = 24, 24
CLASSES = TOP + SHAPES
ROWS = 1 << 13
STEP_TOKENS, RATE = 2048, 0.3
_U = np.uint64
END = mix(np.array([0xE0F], _U))[0]
_NO_ID = -(2**63)
_COUNTS = {"word": "u8", "count": "i8", "shape": "i1"}


@dataclass
class Tokens:
    """Words of some texts, each text closed by an end token: text index, hash and class by last letters."""

    doc: np.ndarray
    word: np.ndarray
    shape: np.ndarray


def tokens_of(texts: list[bytes]) -> Tokens:
    words = words_of([t.lower() for t in texts])
    data = np.frombuffer(b"\n" + b"\n".join(texts).lower(), np.uint8).astype(_U)
    shape = mix(data[words.end] + (data[words.end - 1] << _U(8)) + _U(1)) % _U(SHAPES) if len(words.end) else words.hashes
    ends = words.offsets()[1:]
    return Tokens(
        np.insert(words.doc, ends, np.arange(len(texts))), np.insert(words.hashes, ends, END), np.insert(shape.astype(np.int64), ends, 0)
    )


@dataclass
class ClassModel:
    """The frequent words in order of hash, and the weights of hashed features and of none for each class."""

    top: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def classes(self, tokens: Tokens) -> np.ndarray:
        if not len(self.top):
            return TOP + tokens.shape
        at = np.minimum(np.searchsorted(self.top, tokens.word), len(self.top) - 1)
        return np.where(self.top[at] == tokens.word, at, TOP + tokens.shape)


def _features(tokens: Tokens, classes: np.ndarray) -> np.ndarray:
    """Rows of the weights for each token's context; a context ends where the text begins."""

    def back(values: np.ndarray, n: int) -> np.ndarray:
        found = np.zeros(len(values), _U)
        same = tokens.doc[n:] == tokens.doc[:-n]
        found[n:][same] = values[:-n][same].astype(_U) + _U(1)
        return found

    one, two = back(classes, 1), back(classes, 2)
    contexts = [back(tokens.word, 1), one * _U(CLASSES + 1) + two, back(tokens.word, 2), back(classes, 3)]
    return np.stack([mix(c * _U(8) + _U(i)) % _U(ROWS) for i, c in enumerate(contexts)]).astype(np.int64)


def _class_scores(model: ClassModel, rows: np.ndarray) -> np.ndarray:
    """Natural logarithms of the classes' probabilities but for a term that all classes share; the largest is 0."""
    scores = model.weights[rows[0]]
    for row in rows[1:]:
        scores += model.weights.take(row, axis=0)
    scores += model.bias
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def _class_probabilities(model: ClassModel, rows: np.ndarray) -> np.ndarray:
    scores = _class_scores(model, rows)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def _log_probabilities(model: ClassModel, rows: np.ndarray, own: np.ndarray) -> np.ndarray:
    """Log10 probability of each token's own class, however unlikely it is."""
    scores = _class_scores(model, rows)
    chosen = scores[np.arange(len(own)), own].astype(np.float64)
    return (chosen - np.log(np.exp(scores, out=scores).sum(axis=1))) / np.log(10)


def _learn(model: ClassModel, squares: np.ndarray, tokens: Tokens) -> None:
    """Gradient steps over some texts; a row's rate falls with its squared gradients so far (AdaGrad)."""
    classes = model.classes(tokens)
    features = _features(tokens, classes)
    for low in range(0, len(classes), STEP_TOKENS):
        rows, truth = features[:, low : low + STEP_TOKENS], classes[low : low + STEP_TOKENS]
        wrong = _class_probabilities(model, rows)
        wrong[np.arange(len(truth)), truth] -= 1
        flat = rows.ravel()
        order = np.argsort(flat, kind="stable")
        first = np.flatnonzero(np.diff(flat[order], prepend=-1))
        slopes, used = np.add.reduceat(wrong[order % len(truth)], first, axis=0), flat[order[first]]
        squares[used] += np.einsum("rc,rc->r", slopes, slopes) / CLASSES
        model.weights[used] -= RATE / np.sqrt(squares[used] + 1)[:, None] * slopes
        model.bias -= RATE / len(truth) * wrong.sum(axis=0)


def _train(top: np.ndarray):
    """One set of weights from each task, in slices, with the number of tokens it has learnt from."""

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = ClassModel(top, np.zeros((ROWS, CLASSES), np.float32), np.zeros(CLASSES, np.float32))
        squares, seen = np.zeros(ROWS, np.float32), 0
        for batch in batches:
            for _, texts in chunks(batch["text"]):
                tokens = tokens_of(texts)
                _learn(model, squares, tokens)
                seen += len(tokens.word)
        if seen:
            slices = [*np.array_split(model.weights, 16), model.bias]
            yield pd.DataFrame({"slice": range(len(slices)), "seen": seen, "weights": [s.tobytes() for s in slices]})

    return train


def _mean(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(w, np.float32) * np.float64(n) for w, n in zip(group["weights"], group["seen"]))
    mean = (total / group["seen"].sum()).astype(np.float32)
    return pd.DataFrame({"slice": group["slice"].iloc[:1], "weights": [mean.tobytes()]})


def _count(n_parts: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [tokens_of(texts) for _, texts in chunks(batch["text"])]
            words, first, counts = np.unique(np.concatenate([t.word for t in found]), return_index=True, return_counts=True)
            shape = np.concatenate([t.shape for t in found])[first]
            columns = {"word": words, "count": counts.astype("i8"), "shape": shape.astype("i1")}
            yield deal((words % _U(n_parts)).astype(np.int64), columns)

    return count


_SUMMED = "part int, words binary, counts binary, sizes array<long>, kinds array<long>, top_words array<long>, top_counts array<long>, top_shapes array<int>"


def _sum_counts(n_parts: int):
    """All counts of a part's words, with totals for each class by last letters, and the part's most frequent words."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for found in parts(batches, _COUNTS):
            words, first, place = np.unique(found["word"], return_index=True, return_inverse=True)
            counts, shape = np.bincount(place, found["count"]).astype(np.int64), found["shape"][first].astype(np.int64)
            top = np.lexsort([words, -counts])[:TOP]
            row = {
                "part": int(words[0] % _U(n_parts)),
                "words": words.tobytes(),
                "counts": counts.tobytes(),
                "sizes": np.bincount(shape, counts, SHAPES).astype(np.int64),
                "kinds": np.bincount(shape, minlength=SHAPES),
                "top_words": words[top].view(np.int64),
                "top_counts": counts[top],
                "top_shapes": shape[top],
            }
            yield pd.DataFrame([row])

    return add


def _ask(n_parts: int):
    """For each block of documents and each part of the counts, the block's distinct words that lie there."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, found = None, np.zeros(0, _U)
        for batch in batches:
            for block, group in batch.groupby("block", sort=True):
                if block != current:
                    if current is not None:
                        yield deal((found % _U(n_parts)).astype(np.int64), {"word": found}).assign(block=current)
                    current, found = block, np.zeros(0, _U)
                found = np.unique(np.concatenate([found, *(tokens_of(texts).word for _, texts in chunks(group["text"]))]))
        if current is not None:
            yield deal((found % _U(n_parts)).astype(np.int64), {"word": found}).assign(block=current)

    return ask


def _answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Counts of the words asked for, in their order; 0 for unknown ones.

    The counts of a part (block -1) come before the requests for them.
    """
    current, known, counts = None, np.zeros(0, _U), np.zeros(0, np.int64)
    for batch in batches:
        blocks, numbers, answers = [], [], []
        for part, block, words, own in zip(batch["part"], batch["block"], batch["data"], batch["counts"]):
            words = np.frombuffer(words, _U)
            if block < 0:
                current, known, counts = part, words, np.frombuffer(own, np.int64)
                continue
            answer = np.zeros(len(words), np.int64)
            if part == current:
                at = np.minimum(np.searchsorted(known, words), len(known) - 1)
                answer = np.where(known[at] == words, counts[at], 0)
            blocks.append(block)
            numbers.append(part)
            answers.append(answer.tobytes())
        yield pd.DataFrame({"block": blocks, "part": numbers, "answer": answers})


_SCORES = "place long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _score(model: ClassModel, n_parts: int, total: int, kinds: int, class_sizes: np.ndarray, class_kinds: np.ndarray):
    def score(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pieces = [(first, tokens_of(texts)) for first, texts in chunks(block["text"])]
        words = np.unique(np.concatenate([t.word for _, t in pieces])) if pieces else np.zeros(0, _U)
        counts, part = np.zeros(len(words)), (words % _U(n_parts)).astype(np.int64)
        for number, answer in zip(answers["part"], answers["answer"]):
            counts[part == number] = np.frombuffer(answer, np.int64)
        columns = np.zeros((4, len(block)))
        for first, tokens in pieces:
            count = counts[np.searchsorted(words, tokens.word)]
            classes = model.classes(tokens)
            rows = _features(tokens, classes)
            chosen = np.empty(len(classes))
            for low in range(0, len(classes), STEP_TOKENS):
                own = classes[low : low + STEP_TOKENS]
                chosen[low : low + STEP_TOKENS] = _log_probabilities(model, rows[:, low : low + STEP_TOKENS], own)
            within = np.where(classes < TOP, 1, (count + 0.5) / (class_sizes[classes] + 0.5 * (class_kinds[classes] + 1)))
            base = np.log10((count + 0.5) / (total + 0.5 * (kinds + 1)))
            n = int(tokens.doc[-1]) + 1
            for row, values in zip(columns, (None, count > 0, base, chosen + np.log10(within))):
                row[first : first + n] = np.bincount(tokens.doc, values, n)
        sizes, known, base, own = columns
        return pd.DataFrame(
            {
                "place": block["place"],
                "n_tokens": sizes.astype(np.int64),
                "n_known": known.astype(np.int64),
                "train_tokens": total,
                "base_score": base,
                "score": own,
            }
        )

    return score


def language_model_scores(docs: DataFrame, training: Column) -> DataFrame:
    """Log10 probability of every text of ``docs`` (``doc_id``, ``text``) under a model of those for which ``training`` holds.

    Texts are lower-cased (A-Z) and cut at ASCII white space; an end token
    closes each and is scored too. Returns, for every row, ``doc_id``,
    ``n_tokens``, ``n_known`` (tokens that occur in training), ``train_tokens``
    (their number in all), ``base_score`` (the text under smoothed word
    frequencies alone) and ``score`` (under the full model). A null text is
    empty: only its end is scored.
    """
    # Every block asks every part once, as every task of a shuffle reads from every other.
    n_parts, n_blocks = partitions(docs.sparkSession), number_of_parts(docs)
    place = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("place")
    learnt = docs.where(training).select(F.col("text").cast("binary").alias("text"))
    counts = stored(dealt(learnt.mapInPandas(_count(n_parts), PACKED)).mapInPandas(_sum_counts(n_parts), _SUMMED), "word_counts")

    # One row for each part: class totals and the part's most frequent words.
    summary = counts.select("sizes", "kinds", "top_words", "top_counts", "top_shapes").collect()
    sizes, kinds = (np.sum([np.zeros(SHAPES), *(r[c] for r in summary)], axis=0) for c in ("sizes", "kinds"))
    total, distinct = int(sizes.sum()), int(kinds.sum())
    frequent = sorted(((c, w, s) for r in summary for c, w, s in zip(r["top_counts"], r["top_words"], r["top_shapes"])), reverse=True)[:TOP]
    for count, _, shape in frequent:
        sizes[shape] -= count
        kinds[shape] -= 1
    top = np.sort(np.array([w for _, w, _ in frequent], np.int64).view(_U))

    slices = learnt.mapInPandas(_train(top), "slice int, seen long, weights binary")
    found = slices.groupBy("slice").applyInPandas(_mean, "slice int, weights binary").orderBy("slice").collect()
    flat = np.concatenate([np.frombuffer(r["weights"], np.float32) for r in found] or [np.zeros((ROWS + 1) * CLASSES, np.float32)])
    model = ClassModel(top, flat[:-CLASSES].reshape(ROWS, CLASSES), flat[-CLASSES:])

    texts = docs.select(place, F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"))
    blocks = texts.repartition(n_parts, "block")
    asked = blocks.sortWithinPartitions("block").mapInPandas(_ask(n_parts), f"{PACKED}, block int")
    known = counts.select("part", F.col("words").alias("data"), F.lit(-1).alias("block"), "counts")
    met = known.unionByName(asked, allowMissingColumns=True).repartition(n_parts, "part").sortWithinPartitions("part", "block")
    answers = met.mapInPandas(_answer, "block int, part int, answer binary")
    grades = _score(model, n_parts, total, distinct, np.append(np.zeros(TOP), sizes), np.append(np.zeros(TOP), kinds))
    scored = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(grades, _SCORES)
    return scored.select(F.when(F.col("place") != _NO_ID, F.col("place")).alias("doc_id"), *scored.columns[1:])
