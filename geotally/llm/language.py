"""Language identification by a two-way gated recurrent network over bytes.

The network reads a text's UTF-8 bytes in both directions, in segments of
``SEGMENT`` bytes, and labels every byte with a probability for each language.
A document's probabilities are the means over its bytes. It is trained by
backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.columns import BatchFunction, texts_of, unused_names, with_computed
from geotally.llm.storage import hashed_sample
from geotally.llm.wordhash import chunks

SEGMENT, UNITS = 64, 8
SAMPLE_DOCS, SAMPLE_SEGMENTS = 1500, 6
EPOCHS, LEAST_STEPS, BATCH, RATE = 8, 240, 256, 0.02
UNKNOWN = "und"


@dataclass
class ByteNetwork:
    """Languages and weights; ``inputs`` and ``gates`` have one entry for each direction.

    A step has a reset gate, a keep gate and a candidate, in this order, for
    each unit. Arrays hold units in rows and segments in columns.
    """

    languages: list[str]
    inputs: list[np.ndarray]
    gates: list[np.ndarray]
    out: np.ndarray
    bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [*self.inputs, *self.gates, self.out, self.bias]


def new_network(languages: list[str], seed: int = 1) -> ByteNetwork:
    rng = np.random.default_rng(seed)

    def draw(*shape: int) -> np.ndarray:
        return rng.normal(0, 0.3, shape).astype(np.float32)

    n = len(languages)
    return ByteNetwork(
        languages, [draw(256, 3 * UNITS) for _ in range(2)], [draw(3 * UNITS, UNITS) for _ in range(2)], draw(n, 2 * UNITS), np.zeros((n, 1), np.float32)
    )


def _step(table: np.ndarray, gates: np.ndarray, column: np.ndarray, state: np.ndarray) -> tuple:
    """The next state of every segment, and what its gradient needs."""
    given, recalled = table.take(column, axis=0).T, gates @ state
    both = np.tanh(0.5 * (given[: 2 * UNITS] + recalled[: 2 * UNITS]))
    both *= 0.5
    both += 0.5
    candidate = np.tanh(given[2 * UNITS :] + both[:UNITS] * recalled[2 * UNITS :])
    return candidate + both[UNITS:] * (state - candidate), both, candidate, recalled[2 * UNITS :]


def _probabilities(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=0, initial=-np.inf))
    return scores / scores.sum(axis=0)


def label_bytes(net: ByteNetwork, segments: np.ndarray) -> np.ndarray:
    """Probability of each language at each byte, as ``(byte, language, segment)``."""
    columns = np.ascontiguousarray(segments.T)
    scores = np.empty((SEGMENT, len(net.languages), len(segments)), np.float32)
    for way in range(2):
        state = np.zeros((UNITS, len(segments)), np.float32)
        own = net.out[:, way * UNITS : (way + 1) * UNITS]
        for t in range(SEGMENT) if way == 0 else reversed(range(SEGMENT)):
            state = _step(net.inputs[way], net.gates[way], columns[t], state)[0]
            if way == 0:
                scores[t] = own @ state + net.bias
            else:
                scores[t] = _probabilities(scores[t] + own @ state)
    return scores


def _gradients(net: ByteNetwork, segments: np.ndarray, language: np.ndarray) -> list[np.ndarray]:
    """Gradient of the mean log loss over all bytes, by backpropagation through time."""
    columns, n = np.ascontiguousarray(segments.T), len(segments)
    states = np.zeros((2, SEGMENT + 1, UNITS, n), np.float32)
    order = [list(range(SEGMENT)), list(reversed(range(SEGMENT)))]
    kept = [[], []]
    for way in range(2):
        for i, t in enumerate(order[way]):
            states[way, i + 1], *parts = _step(net.inputs[way], net.gates[way], columns[t], states[way, i])
            kept[way].append(parts)
    hidden = np.concatenate([states[0, 1:], states[1, :0:-1]], axis=1)
    wrong = np.stack([_probabilities(net.out @ h + net.bias) for h in hidden])
    wrong[:, language, np.arange(n)] -= 1
    wrong /= n * SEGMENT
    out = np.einsum("tcn,thn->ch", wrong, hidden, optimize=True)
    to_hidden = np.stack([net.out.T @ w for w in wrong])
    inputs, gates = [np.zeros_like(x) for x in net.inputs], [np.zeros_like(x) for x in net.gates]
    for way in range(2):
        back = np.zeros((UNITS, n), np.float32)
        for i in reversed(range(SEGMENT)):
            t, (both, candidate, recalled), state = order[way][i], kept[way][i], states[way, i]
            reset, keep = both[:UNITS], both[UNITS:]
            total = to_hidden[t, way * UNITS : (way + 1) * UNITS] + back
            new = total * (1 - keep) * (1 - candidate**2)
            slopes = np.concatenate([new * recalled, total * (state - candidate)]) * both * (1 - both)
            np.add.at(inputs[way], columns[t], np.concatenate([slopes, new]).T)
            slopes = np.concatenate([slopes, new * reset])
            gates[way] += slopes @ state.T
            back = total * keep + net.gates[way].T @ slopes
    return [*inputs, *gates, out, wrong.sum(axis=(0, 2))[:, None]]


def train(texts: list[bytes], languages: list[str], seed: int = 1) -> ByteNetwork:
    """Fit a network to labelled texts by stochastic gradient steps with running moments (Adam)."""
    rng = np.random.default_rng(seed)
    net = new_network(sorted(set(languages)), seed)
    number = {language: i for i, language in enumerate(net.languages)}
    rows, labels = [], []
    for text, language in zip(texts, languages):
        own = segmented(text.lower())[0]
        for i in rng.permutation(len(own))[:SAMPLE_SEGMENTS]:
            rows.append(own[i])
            labels.append(number[language])
    if not rows or len(net.languages) < 2:
        return net
    rows, labels = np.stack(rows), np.array(labels)
    weights = net.weights()
    means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
    batches = max(1, len(rows) // BATCH)
    epochs = max(EPOCHS, -(-LEAST_STEPS // batches))
    for epoch in range(epochs):
        for part in np.array_split(rng.permutation(len(rows)), batches):
            step += 1
            rate = RATE * (1 - epoch / epochs) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for w, m, s, g in zip(weights, means, squares, _gradients(net, rows[part], labels[part])):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= (rate * m / (np.sqrt(s) + 1e-8)).astype(np.float32)
    return net


def segmented(text: bytes) -> tuple[np.ndarray, int]:
    """A text's bytes in rows of ``SEGMENT``, the last filled up with spaces, and the text's length."""
    filled = text + b" " * (-len(text) % SEGMENT)
    return np.frombuffer(filled, np.uint8).reshape(-1, SEGMENT), len(text)


def document_probabilities(net: ByteNetwork, texts: list[bytes]) -> np.ndarray:
    """Mean probabilities over the bytes of each text, as ``(text, language)``."""
    parts = [segmented(t.lower()) for t in texts]
    segments = np.concatenate([p for p, _ in parts])
    counts = np.array([len(p) for p, _ in parts])
    sums = np.zeros((len(segments), len(net.languages)))
    last = np.cumsum(counts) - 1
    used = np.full(len(segments), SEGMENT)
    full = counts > 0
    used[last[full]] = [n - (c - 1) * SEGMENT for (_, n), c in zip(parts, counts) if c]
    for low in range(0, len(segments), 4096):
        found = label_bytes(net, segments[low : low + 4096])
        found *= (np.arange(SEGMENT)[:, None] < used[None, low : low + 4096])[:, None, :]
        sums[low : low + 4096] = found.sum(axis=0).T
    totals = np.zeros((len(texts), len(net.languages)))
    np.add.at(totals, np.repeat(np.arange(len(texts)), counts), sums)
    return totals / np.maximum([n for _, n in parts], 1)[:, None]


def fit_language_model(labelled: DataFrame) -> ByteNetwork:
    """Train on a sample of the rows of ``labelled`` (``doc_id``, ``text``, ``lang``) that have both text and language.

    The sample is the ``SAMPLE_DOCS`` rows with the smallest hash of their id,
    and of each at most ``SAMPLE_SEGMENTS`` segments, so training takes the same
    time at every size of the corpus.
    """
    usable = labelled.where((F.length("text") > 0) & F.col("lang").isNotNull())
    sample = hashed_sample(usable.select("doc_id", "text", "lang"), SAMPLE_DOCS)
    return train([r["text"].encode() for r in sample], [r["lang"] for r in sample])


def with_language(docs: DataFrame, net: ByteNetwork, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """``docs`` with the likeliest language of ``text`` and its probability, in columns called ``names``.

    A null text, or one without any letter, is ``und`` with score 0, as is any
    text if the network knows no language. The new columns replace those of the
    same names.
    """

    def start() -> BatchFunction:
        def compute(batch: pa.RecordBatch) -> dict:
            languages, scores = [], []
            for _, texts in chunks(texts_of(batch)):
                found = document_probabilities(net, texts)
                for text, own in zip(texts, found):
                    known = len(own) > 0 and any(map(str.isalpha, text.decode()))
                    best = int(own.argmax()) if known else 0
                    languages.append(net.languages[best] if known else UNKNOWN)
                    scores.append(min(1.0, float(own[best])) if known else 0.0)
            return dict(zip(names, (languages, scores)))

        return compute

    return with_computed(docs, start, f"{names[0]} string, {names[1]} double")


def in_known_language(docs: DataFrame, net: ByteNetwork, least: float = 0.4) -> DataFrame:
    """The rows of ``docs`` whose text has a language with a probability of ``least`` or more.

    A network that knows no language can't tell, so then every text with a letter stays.
    """
    if not len(net.languages):
        return docs.where(F.col("text").rlike(r"\p{L}"))
    language, likelihood = unused_names(docs, "_language", "_likelihood")
    judged = with_language(docs, net, (language, likelihood))
    return judged.where((F.col(language) != UNKNOWN) & (F.col(likelihood) >= least)).select(*docs.columns)
