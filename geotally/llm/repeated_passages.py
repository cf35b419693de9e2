"""Removing passages that already occur earlier in the corpus.

A window is a run of ``length`` consecutive words of one document. A window is
a repeat if the same words also start earlier: in a document with a smaller
id, or further up in the same document. Every word that a repeat covers is cut.

Seeds are winnowed anchors: of the short word grams in a window, the one with
the smallest hash. Equal windows have equal anchors, so only windows around an
anchor that occurs twice can be repeats. The stretch of text around an anchor
that its windows cover is compared first: where a whole stretch is the same,
all but its first place are repeats at once. Where stretches differ, which is
at the ends of a repeated passage, the windows themselves are compared, which
extends the match as far as it reaches. Adjacent repeats join into maximal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geotally.llm.columns import texts_of, unused_names, with_computed
from geotally.llm.packed import PACKED, deal, dealt, number_of_parts, parts
from geotally.llm.storage import stored
from geotally.llm.wordhash import RunHashes, anchors, chunks, mix, words_of

GRAM = 5
_NO_ID = -(2**63)
_STRETCH = {"anchor": "u8", "stretch": "u8", "place": "i8", "tag": "i4", "start": "i4", "count": "i4", "state": "i1"}
_WINDOW = {"window": "u8", "place": "i8", "tag": "i4", "start": "i4"}
_SPANS = "place long, tag int, start int, count int"
#: States of a stretch: still to compare, a repeat, or to be compared window by window.
_OPEN, _REPEAT, _MIXED = 0, 1, 2


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where a sorted table's row differs from the one before in any column."""
    new = np.zeros(len(columns[0]), bool)
    new[:1] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return new


def _sorted(columns: dict[str, np.ndarray], *by: str) -> dict[str, np.ndarray]:
    order = np.lexsort([columns[name] for name in reversed(by)])
    return {name: c[order] for name, c in columns.items()}


def _elsewhere(rows: dict[str, np.ndarray], new: np.ndarray) -> np.ndarray:
    """Rows of a sorted table at another place than the first row of their group; a repeated row is at the same."""
    first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
    return np.any([rows[name] != rows[name][first] for name in ("place", "tag", "start")], axis=0)


def _judge(rows: dict[str, np.ndarray], final: bool) -> dict[str, np.ndarray]:
    """Set the state of open stretches as far as these rows tell.

    Of equal stretches all but the first are repeats. An anchor with two
    different stretches makes the first of each mixed; before the last
    comparison, two of them stay open to tell other tasks so.
    """
    settled = {name: c[rows["state"] != _OPEN] for name, c in rows.items()}
    rows = _sorted({name: c[rows["state"] == _OPEN] for name, c in rows.items()}, "anchor", "stretch", "place", "tag", "start")
    new_anchor = _changes(rows["anchor"])
    new_stretch = _changes(rows["anchor"], rows["stretch"])
    number = np.cumsum(new_stretch)
    first = np.flatnonzero(new_anchor)
    group = np.cumsum(new_anchor) - 1
    rank = number - number[first][group]
    variants = np.append(number[first[1:] - 1], number[-1:]) - number[first] + 1
    mixed = variants[group] > 1 if final else rank > 1
    rows["state"] = np.where(_elsewhere(rows, new_stretch), _REPEAT, np.where(mixed, _MIXED, _OPEN)).astype(np.int8)
    return {name: np.concatenate([c, settled[name]]) for name, c in rows.items()}


def _stretches(length: int, n_parts: int):
    """Anchors of every document and the stretch of text that the windows of each cover."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {name: [] for name in _STRETCH}
            place, tag = batch["place"].to_numpy(), batch["tag"].to_numpy()
            for first, texts in chunks(batch["text"]):
                words = words_of(texts)
                n = len(words.hashes)
                if n < length:
                    continue
                runs = RunHashes(words.hashes)
                grams = runs.every(GRAM)
                window = np.flatnonzero(words.doc[: n - length + 1] == words.doc[length - 1 :])
                chosen = anchors(grams, length - GRAM + 1)[window]
                new = np.flatnonzero(_changes(chosen))
                low, chosen = window[new], chosen[new]
                count = np.diff(np.append(new, len(window)))
                doc = words.doc[low]
                found["anchor"].append(grams[chosen])
                found["stretch"].append(mix(runs.get(low, low + count + length - 1) + (chosen - low).astype(np.uint64)))
                found["place"].append(place[first + doc])
                found["tag"].append(tag[first + doc])
                found["start"].append(low - words.offsets()[doc])
                found["count"].append(count)
                found["state"].append(np.zeros(len(low)))
            if found["anchor"]:
                rows = _judge({name: np.concatenate(c).astype(_STRETCH[name]) for name, c in found.items()}, final=False)
                by = np.where(rows["state"] == _OPEN, rows["anchor"], rows["stretch"] ^ rows["start"].astype(np.uint64))
                yield deal((mix(by) % np.uint64(n_parts)).astype(np.int64), rows)

    return find


def _settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in parts(batches, _STRETCH):
        rows = _judge(rows, final=True)
        hit = rows["state"] != _OPEN
        yield pd.DataFrame({name: rows[name][hit] for name in ("place", "tag", "start", "count", "state")})


def _windows(length: int, n_parts: int):
    """Hashes of the windows of mixed stretches."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, list[np.ndarray]] = {name: [] for name in _WINDOW}
            for first, texts in chunks(batch["text"]):
                words = words_of(texts)
                runs, offsets = RunHashes(words.hashes), words.offsets()
                rows = batch.iloc[first : first + len(texts)]
                each = [len(s) for s in rows["starts"]]
                start, count = (np.concatenate([np.asarray(x, np.int64) for x in rows[c]]) for c in ("starts", "counts"))
                doc = np.repeat(np.repeat(np.arange(len(texts)), each), count)
                within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                start = np.repeat(start, count) + within
                at = start + offsets[doc]
                found["window"].append(runs.get(at, at + length))
                found["place"].append(rows["place"].to_numpy()[doc])
                found["tag"].append(rows["tag"].to_numpy()[doc])
                found["start"].append(start)
            columns = {name: np.concatenate(c).astype(_WINDOW[name]) for name, c in found.items()}
            yield deal((columns["window"] % np.uint64(n_parts)).astype(np.int64), columns)

    return find


def _repeated_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in parts(batches, _WINDOW):
        rows = _sorted(rows, "window", "place", "tag", "start")
        again = _elsewhere(rows, _changes(rows["window"]))
        found = pd.DataFrame({name: rows[name][again] for name in ("place", "tag", "start")})
        yield found.assign(count=np.int32(1))


def _cut(length: int, places: tuple[str, str]):
    """The text without repeats: a cut word goes with the white space up to the next word.

    ``places`` names the columns with the first windows of repeated runs and their numbers.
    """

    def compute(batch: pa.RecordBatch) -> dict:
        kept, n_words, n_removed = [], [], []
        starts, counts = (batch.column(c).to_pylist() for c in places)
        for first, texts in chunks(texts_of(batch)):
            words = words_of(texts)
            offsets = words.offsets()
            depth = np.zeros(len(words.hashes) + 1, np.int32)
            for i in range(len(texts)):
                if s := starts[first + i]:
                    low = np.asarray(s) + offsets[i]
                    np.add.at(depth, low, 1)
                    np.add.at(depth, low + np.asarray(counts[first + i]) + (length - 1), -1)
            removed = np.cumsum(depth[:-1]) > 0
            limit = 0
            for i, text in enumerate(texts):
                own = removed[offsets[i] : offsets[i + 1]]
                if own.any():
                    begins = words.start[offsets[i] : offsets[i + 1]] - limit
                    lengths = np.diff(np.append(begins, len(text)))
                    keep = np.concatenate([np.ones(begins[0], bool), np.repeat(~own, lengths)])
                    kept.append(np.frombuffer(text, np.uint8)[keep].tobytes().decode())
                else:
                    kept.append(text.decode())
                n_words.append(len(own))
                n_removed.append(int(own.sum()))
                limit += len(text) + 1
        return {"text": kept, "n_words": n_words, "n_removed": n_removed}

    return lambda: compute


def without_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``docs`` with every repeated window of ``length`` words cut from ``text``, and ``n_words``, ``n_removed``.

    Words are runs of characters other than ASCII white space, compared as
    they are. ``n_words`` counts those before the cut. A null text has no words
    and becomes empty. Columns that ``docs`` has under the new names are
    replaced; all others stay.

    Ids order the documents; a missing id comes first, and texts with the same
    id are ordered by a hash of the text. A row that repeats both id and text is
    the same document and is cut alike.
    """
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    place, tag, starts, counts = unused_names(docs, "_place", "_tag", "_starts", "_counts")
    # Both joins below shuffle the texts by document; they share one shuffle.
    rows = docs.select(
        *names,
        F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias(place),
        F.hash("text").alias(tag),
    )
    by_id = rows.hint("merge")
    texts = rows.select(F.col(place).alias("place"), F.col(tag).alias("tag"), F.col("text").cast("binary").alias("text"))
    n_parts = number_of_parts(docs)
    spans = stored(
        dealt(texts.mapInPandas(_stretches(length, n_parts), PACKED)).mapInPandas(_settle, f"{_SPANS}, state byte"), "stretches"
    )

    def by_document(found: DataFrame) -> DataFrame:
        grouped = found.groupBy("place", "tag")
        return grouped.agg(F.collect_list("start").alias(starts), F.collect_list("count").alias(counts)).select(
            F.col("place").alias(place), F.col("tag").alias(tag), starts, counts
        )

    key = [place, tag]
    mixed = by_id.join(by_document(spans.where(F.col("state") == _MIXED)), key).select(
        F.col(place).alias("place"),
        F.col(tag).alias("tag"),
        F.col("text").cast("binary").alias("text"),
        F.col(starts).alias("starts"),
        F.col(counts).alias("counts"),
    )
    windows = dealt(mixed.mapInPandas(_windows(length, n_parts), PACKED)).mapInPandas(_repeated_windows, _SPANS)
    repeats = spans.where(F.col("state") == _REPEAT).drop("state").union(windows)
    marked = by_id.join(by_document(repeats), key, "left")
    return with_computed(marked, _cut(length, (starts, counts)), "text string, n_words long, n_removed long", drop=[*key, starts, counts])
