"""Finding licence notices with a suffix automaton over known templates.

The automaton knows every run of words that occurs in any template. Reading a
text word by word, it tells at each word how long a run ending there is known
(the matching statistics). Within the known runs, each template has matches of
its own, which end where that template goes on with another word. They are
chained in template order; the share of a template's words that a chain covers
says how much of the notice the text holds, even if it is reworded, cut or
interrupted in places.

The templates are short notices (:data:`NOTICES`), the full texts in the folder
``licence_texts``, and any others that a caller has.
"""

from __future__ import annotations

from functools import lru_cache, partial
from itertools import groupby
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import numpy as np
from pyspark.sql import DataFrame

from geotally.llm.columns import BatchFunction, texts_of, with_computed

#: Phrases whose every occurrence is counted, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

_GNU = (
    "this {thing} is free software you can redistribute it and or modify it under the terms of the gnu {name}general public "
    "license as published by the free software foundation"
)
_GNU_VERSION = _GNU + (
    " either version {version} of the license or at your option any later version this {thing} is distributed in the hope that it "
    "will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular "
    "purpose see the gnu {name}general public license for more details you should have received a copy of the gnu {name}general "
    "public license along with this {thing} if not see https www gnu org licenses"
)
_GNU_LICENCES = {
    "gpl": ("", ["1", "2", "3"]),
    "lgpl": ("LESSER ", ["2 1", "3"]),
    "agpl": ("AFFERO ", ["3"]),
}

#: Well-known notices, by label. A text must have the words in capitals and the numbers: they tell licences apart.
NOTICES = {
    "mit": [
        "released under the MIT license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction",
    ],
    "apache-2.0": [
        "licensed under the APACHE license version 2 0",
        "licensed under the APACHE license version 2 0 the license you may not use this file except in compliance with the license",
    ],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted provided that"],
    "mpl-2.0": ["this source code form is subject to the terms of the MOZILLA public license v 2 0"],
    "reserved": ["all rights reserved"],
}
for _kind in ("", "nc", "sa", "nd", "nc sa", "nc nd"):
    NOTICES["-".join(["cc-by", *_kind.split()])] = [f"licensed under CC BY {_kind.upper()}"]
for _label, (_name, _versions) in _GNU_LICENCES.items():
    _things = ("program", "library")
    NOTICES[_label] = [f"licensed under the gnu {_name}GENERAL public license", *(_GNU.format(thing=t, name=_name) for t in _things)]
    for _version in _versions:
        NOTICES[f"{_label}-{_version.replace(' ', '.') if ' ' in _version else _version + '.0'}"] = [
            f"licensed under the gnu {_name}GENERAL public license version {_version}",
            *(_GNU_VERSION.format(thing=t, name=_name, version=_version) for t in _things),
        ]
MIN_RUN, MAX_GAP, MIN_COVERED = 2, 12, 0.75
#: Full texts hold most runs of a few common words, so theirs must be longer; so many words in a chain are no chance match.
TEXT_RUN, PASSAGE = 4, 40

_WORD = set(b"0123456789abcdefghijklmnopqrstuvwxyz") | set(range(128, 256))
_CLEAN = bytes(b if b in _WORD else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def words(text: bytes) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and characters beyond ASCII."""
    return text.translate(_CLEAN).split()


class Chain(NamedTuple):
    """Matches of one template in its order: their words in all, and ``(text start, text end, template start, template end)`` of each."""

    template: int
    covered: int
    spans: list[tuple[int, int, int, int]]


class TemplateAutomaton:
    """A generalised suffix automaton over the words of several templates; those after the first ``n_notices`` are full texts."""

    def __init__(self, templates: list[tuple[str, list[bytes]]], n_notices: int | None = None) -> None:
        self.labels = [label for label, _ in templates]
        self.templates = [t for _, t in templates]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        ends: list[set[tuple[int, int]]] = [set()]
        for number, (_, template) in enumerate(templates):
            state = 0
            for position, word in enumerate(template):
                state = self._extend(state, word, ends)
                ends[state].add((number, position + 1))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            ends[self.link[state]] |= ends[state]
        self.ends = [sorted(e) for e in ends]
        n_notices = len(templates) if n_notices is None else n_notices
        self.notice_ends = [[e for e in own if e[0] < n_notices] for own in self.ends]
        self.matches = lru_cache(1 << 12)(self._matches)

    def _new(self, length: int, link: int, edges: dict[bytes, int], ends: list) -> int:
        self.next.append(edges)
        self.link.append(link)
        self.length.append(length)
        ends.append(set())
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int, ends: list) -> int:
        """The state for runs that reach ``target`` from ``state``: a shorter copy of it if longer runs end there too."""
        if self.length[target] == self.length[state] + 1:
            return target
        copy = self._new(self.length[state] + 1, self.link[target], dict(self.next[target]), ends)
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes, ends: list) -> int:
        if word in self.next[last]:
            return self._split(last, word, self.next[last][word], ends)
        state = self._new(self.length[last] + 1, 0, {}, ends)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            self.link[state] = self._split(last, word, self.next[last][word], ends)
        return state

    def runs(self, text: list[bytes], start: int) -> list[tuple[int, int, int]]:
        """Known runs that can't be extended, as ``(end, length, state)``; ``start`` is the first word's position."""
        found, state, length = [], 0, 0
        for position, word in enumerate(text, start):
            if word not in self.next[state] and length >= MIN_RUN:
                found.append((position, length, state))
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
        if length >= MIN_RUN:
            found.append((start + len(text), length, state))
        return found

    def _matches(self, run: tuple[bytes, ...]) -> list[tuple[int, int, int, int]]:
        """Every template's longest matches within a known run, as ``(template, end, length, template end)``."""
        found, state = [], 0
        for end, word in enumerate(run, 1):
            state = self.next[state][word]
            at, length = state, end
            while length >= MIN_RUN:
                for number, place in (self.ends if length >= TEXT_RUN else self.notice_ends)[at]:
                    template = self.templates[number]
                    grows_left = length < min(end, place) and template[place - length - 1] == run[end - length - 1]
                    grows_right = end < len(run) and place < len(template) and template[place] == run[end]
                    if not grows_left and not grows_right:
                        found.append((number, end, length, place))
                at = self.link[at]
                length = self.length[at]
        return found

    def chains(self, text: list[bytes], runs: list[tuple[int, int, int]]) -> list[Chain]:
        """Chains of matches that don't overlap others of their template, those that cover most first."""
        matches: dict[int, set[tuple[int, int, int]]] = {}
        for run_end, run_length, _ in runs:
            start = run_end - run_length
            for number, end, length, place in self.matches(tuple(text[start:run_end])):
                matches.setdefault(number, set()).add((start + end, length, place))
        return [chain for number, own in matches.items() for chain in _chained(number, sorted(own))]


def _chained(template: int, matches: list[tuple[int, int, int]]) -> list[Chain]:
    """Chains of a template's matches ``(text end, length, template end)``, which are in order."""
    totals, before = [], []
    for j, (end, length, place) in enumerate(matches):
        total, previous = length, -1
        for i in range(j - 1, -1, -1):
            old_end, _, old_place = matches[i]
            if end - length - old_end > MAX_GAP:
                break
            if old_end < end and old_place < place:
                new = min(length, end - old_end, place - old_place)
                if totals[i] + new > total:
                    total, previous = totals[i] + new, i
        totals.append(total)
        before.append(previous)
    chains: list[Chain] = []
    used, taken = np.zeros(len(matches), bool), np.zeros(matches[-1][0], bool)
    for last in sorted(range(len(matches)), key=lambda j: -totals[j]):
        spans, j = [], last
        while j >= 0 and not used[j]:
            used[j] = True
            end, length, place = matches[j]
            new = totals[j] - (totals[before[j]] if before[j] >= 0 else 0)
            spans.append((end - new, end, place - new, place))
            j = before[j]
        if spans and j < 0 and not taken[spans[-1][0] : spans[0][1]].any():
            taken[spans[-1][0] : spans[0][1]] = True
            chains.append(Chain(template, totals[last], spans[::-1]))
    return chains


def _best(chains: list[Chain], n_words: int) -> list[Chain]:
    """Without the chains that overlap one covering more words: a passage is credited to what explains most of it."""
    kept, taken = [], np.zeros(n_words, bool)
    for _, equal in groupby(sorted(chains, key=lambda c: -c.covered), lambda c: c.covered):
        free = [c for c in equal if not taken[c.spans[0][0] : c.spans[-1][1]].any()]
        for chain in free:
            taken[chain.spans[0][0] : chain.spans[-1][1]] = True
        kept += free
    return kept


def licence_texts() -> tuple[tuple[str, str], ...]:
    """Label and full text of the licences in the folder ``licence_texts``."""
    return tuple((p.stem, p.read_text(encoding="utf-8")) for p in sorted((Path(__file__).parent / "licence_texts").glob("*.txt")))


@lru_cache(2)
def _automaton(texts: tuple[tuple[str, str], ...]) -> tuple[TemplateAutomaton, list[list[list[int]]]]:
    """The automaton of all notices and ``texts``, and for each notice the places of each word that tells it from others."""
    notices = [(label, t.split()) for label, own in NOTICES.items() for t in own]
    telling = [[[i for i, v in enumerate(t) if v == w] for w in sorted(set(t)) if w.isupper() or w.isdigit()] for _, t in notices]
    templates = [(label, [w.lower().encode() for w in t]) for label, t in notices]
    full = [(label, found) for label, text in texts if (found := words(text.encode()))]
    return TemplateAutomaton(templates + full, len(templates)), telling


def _scanner(texts: tuple[tuple[str, str], ...]) -> BatchFunction:
    automaton, telling = _automaton(texts)

    def holds(chain: Chain) -> bool:
        """Whether a chain covers enough of its template and, in a notice, all words that tell it from others."""
        enough = MIN_COVERED * len(automaton.templates[chain.template])
        if chain.template >= len(telling):
            return chain.covered >= min(enough, PASSAGE)
        covered = {i for _, _, low, high in chain.spans for i in range(low, high)}
        return chain.covered >= enough and not any(covered.isdisjoint(places) for places in telling[chain.template])

    phrases = [(p.encode().split(), label) for p, label in PHRASES.items()]
    known = set().union(*automaton.templates, *(p for p, _ in phrases))
    starts: dict[bytes, list[tuple[list[bytes], str]]] = {}
    for phrase, label in phrases:
        starts.setdefault(phrase[0], []).append((phrase, label))

    def scan(text: bytes) -> tuple:
        found = words(text)
        is_known = np.fromiter(map(known.__contains__, found), bool, len(found))
        # Stretches of known words; all others match nothing.
        edges = np.flatnonzero(np.diff(is_known, prepend=False, append=False))
        places, base, runs = [], set(), []
        for low, high in edges.reshape(-1, 2).tolist():
            if high - low < MIN_RUN:
                continue
            stretch = found[low:high]
            runs += automaton.runs(stretch, low)
            for i, word in enumerate(stretch):
                for phrase, label in starts.get(word, ()):
                    if stretch[i : i + len(phrase)] == phrase:
                        places.append(low + i)
                        base.add(label)
        chains = automaton.chains(found, runs)
        shares = [c.covered / len(automaton.templates[c.template]) for c in chains]
        notices = _best([c for c in chains if holds(c)], len(found))
        labels = base | {automaton.labels[c.template] for c in notices}
        spans = [dict(zip(_SPAN, (automaton.labels[c.template], *span))) for c in notices for span in c.spans]
        return (
            len(found),
            len(places),
            min(places, default=None),
            max(places, default=None),
            ",".join(sorted(base)),
            ",".join(sorted(labels)),
            max(shares, default=0.0),
            sorted(spans, key=lambda s: (s["text_start"], s["label"])),
        )

    def compute(batch: pa.RecordBatch) -> dict:
        rows = [scan(t or b"") for t in texts_of(batch)]
        return dict(zip(_FIELDS, map(list, zip(*rows))))

    return compute


_FIELDS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans")
_SPAN = ("label", "text_start", "text_end", "template_start", "template_end")


def with_licences(docs: DataFrame, texts: DataFrame | None = None) -> DataFrame:
    """``docs`` with the licence phrases and notices found in ``text``.

    ``n_base`` counts the places of :data:`PHRASES`, ``first_word`` and
    ``last_word`` are the smallest and largest word they start at (null without
    any), and ``base_labels`` names them. ``labels`` adds the notices of which at
    least three quarters are covered, with all words that tell licences apart,
    and the full texts of which that share or a passage of ``PASSAGE`` words is;
    of those that overlap, the one with most words covered. ``spans`` tells which
    words of the text are which words of the notice or full text (ends are
    exclusive). ``score`` is the largest covered share of any. ``texts`` adds
    full texts (columns ``label`` and ``text``) to those known. Labels are distinct, sorted and joined by commas. A null text
    has no words. The new columns replace those of the same names.
    """
    fields = "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, "
    fields += "spans array<struct<label string, text_start long, text_end long, template_start long, template_end long>>"
    more = tuple((r["label"], r["text"]) for r in texts.select("label", "text").collect()) if texts is not None else ()
    return with_computed(docs, partial(_scanner, licence_texts() + more), fields)
