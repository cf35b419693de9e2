"""Token files, piece ids, licences and the trained models.

Tokenizers come from the folder in TOKENIZER_DIR. All texts are made up for the tests.
"""

import collections
import math
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from geotally.llm.language import fit_language_model, in_known_language, with_language
from geotally.llm.language_model import CLASSES, ClassModel, _log_probabilities, language_model_scores
from geotally.llm.licences import TemplateAutomaton, licence_texts, with_licences
from geotally.llm.pieces import PieceModel, with_piece_ids
from geotally.llm.quality import LineModel, N_FEATURES, _chain, fit_quality_model, with_quality
from geotally.llm.token_files import Encoder, read_token_files, write_token_files

TEXTS = [
    None, "", " ", "  two  spaces ", "\n\nlines\n", "don't we'll x86_64 != ->", "日本 語 😀😀", "ÀÉ é́ ﬁ½", "a\tb\r\nc\x0b",
    "<|endoftext|> x", "<s> <0x0A>", "na" * 3000, "the cat sat on the mat " * 40, "ünïcödé wörds",
]
WORDS = {"en": "the of and house river under green light", "de": "der die und straße über grün licht wörter", "fr": "le la et où été forêt lumière déjà"}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(7 * i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").persist()


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = []
    for i in range(240):
        lang = rng.choice(list(WORDS))
        lines = [" ".join(rng.choices(WORDS[lang].split(), k=9)) for _ in range(rng.randint(1, 6))]
        good = i % 3 > 0
        rows.append((i, "\n".join(lines if good else [x.upper().replace(" ", "!! ") for x in lines]), lang, int(good)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int").persist()


def test_piece_ids_equal_the_library(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = with_piece_ids(docs, path).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        assert row.piece_ids == library.encode(row.text or "") and row.n_pieces == len(row.piece_ids) and row.restored


def test_token_files_hold_what_the_library_gives(docs, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, start = tokenizers.Tokenizer.from_file(path), 0
    write_token_files(docs, path, 2, str(tmp_path / "files"))
    for row, text in zip(read_token_files(docs.sparkSession, str(tmp_path / "files")).orderBy("doc_id").collect(), TEXTS, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_encoders_equal_the_libraries_on_random_texts():
    rng, folder = random.Random(5), os.environ["TOKENIZER_DIR"]
    texts = ["".join(rng.choice("aAbsStTreRE'’.,;& \n\t▁éÉ\u0301ßç»«1٣<|中😀") for _ in range(rng.randint(0, 60))) for _ in range(3000)]
    texts += ["Don't STOP'sx a»,b", "a<b ABC <|endoftext|> X", "  two  marks\n\n and lines ", "the thing, therein; re-ring"]
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as file:
        definition = file.read()
    words, library = Encoder(definition), tokenizers.Tokenizer.from_str(definition)
    for text in texts:
        assert np.frombuffer(words.encode(text.encode()), "<u2").tolist() == library.encode(text, add_special_tokens=False).ids, text
    with open(f"{folder}/piece_bpe_32k.model", "rb") as file:
        model = file.read()
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text, ids in zip(texts, PieceModel(model).encode(texts)):
        assert ids.tolist() == processor.encode(text), text


def test_empty_tables_give_empty_results(docs, tmp_path):
    none, path = docs.limit(0), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(none, path, 2, str(tmp_path / "files"))
    assert read_token_files(docs.sparkSession, str(tmp_path / "files")).count() == 0
    assert with_licences(none).count() == 0
    assert language_model_scores(none, F.lit(True)).count() == 0


def test_automaton_finds_the_longest_known_runs():
    rng = random.Random(4)
    templates = [("x", [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randint(1, 12))]) for _ in range(6)]
    known = {tuple(t[i:j]) for _, t in templates for i in range(len(t)) for j in range(i + 1, len(t) + 1)}
    automaton = TemplateAutomaton(templates)
    for _ in range(200):
        text = [rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(15)]
        longest = [max((n for n in range(1, i + 1) if tuple(text[i - n : i]) in known), default=0) for i in range(16)]
        expected = [(i, longest[i]) for i in range(16) if longest[i] > 1 and (i == 15 or longest[i + 1] != longest[i] + 1)]
        found = automaton.runs(text, 0)
        assert [(end, n) for end, n, _ in found] == expected
        for end, n, state in found:
            places = {(k, j) for k, (_, t) in enumerate(templates) for j in range(n, len(t) + 1) if t[j - n : j] == text[end - n : end]}
            assert set(automaton.ends[state]) == places


def test_licence_phrases_and_notices(spark):
    rows = [
        (1, "By CC BY-NC. All rights\nreserved; ALL RIGHTS RESERVED"),
        (2, "Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation "
            "files (the Software), to deal in the Software without any restriction"),
        (3, None),
        (4, "general public, license"),
    ]
    got = {r.doc_id: r for r in with_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (3, 1, 7, "cc-by,reserved")
    assert got[2].labels == "mit" and got[2].base_labels == "" and 0.75 <= got[2].score < 1
    assert (got[3].n_words, got[3].n_base, got[3].first_word, got[3].labels, got[3].score) == (0, 0, None, "", 0)
    assert got[4].base_labels == "gpl"


def found_licences(spark, rows, **options):
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    return [r.labels for r in with_licences(docs, **options).orderBy("doc_id").collect()]


def test_short_notice_before_a_word_of_a_longer_one(spark):
    texts = ["Licensed under the Apache License, Version 2.0. The source is here.", "Released under the MIT License. Permission is needed."]
    assert found_licences(spark, texts) == ["apache-2.0", "mit"]


def test_notices_that_differ_in_one_word(spark):
    expected = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-ND 4.0": "cc-by,cc-by-nd",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "This work is licensed under the GNU General Public License, version 2": "gpl,gpl-2.0",
        "This work is licensed under the GNU General Public License, version 3": "gpl,gpl-3.0",
        "Licensed under the GNU Lesser General Public License, version 2.1": "gpl,lgpl-2.1",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation": "gpl,lgpl",
    }
    assert found_licences(spark, expected) == list(expected.values())


def test_full_texts_passages_and_spans(spark):
    full = dict(licence_texts())
    disclaimer = full["isc"][full["isc"].index("THE SOFTWARE IS PROVIDED") :]
    header = (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version. This program is "
        "distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        "FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General Public License for more details."
    )
    own = "Whoever finds these pages may read them aloud to friends but must return each page to its shelf before the sun sets"
    texts = [full["isc"], disclaimer, full["unlicense"], full["cc0-1.0"], header, f"x y {own}"]
    more = spark.createDataFrame([("library-rules", own)], "label string, text string")
    assert found_licences(spark, texts, texts=more) == ["isc", "isc", "unlicense", "cc0-1.0", "gpl,lgpl-3.0", "library-rules"]
    docs = spark.createDataFrame([(f"x y {own}",)], "text string")
    n = len(own.split())
    assert [tuple(s) for s in with_licences(docs, more).first().spans] == [("library-rules", 2, n + 2, 0, n)]


def test_language_model_counts_and_held_out_texts(labelled, docs):
    rows = labelled.select("doc_id", "text").union(docs.select(F.col("doc_id") + 1000, "text"))
    training = F.col("doc_id") % 5 != 1
    counts = collections.Counter()
    for row in rows.where(training).collect():
        counts.update([*(row.text or "").encode().lower().split(), None])
    total, kinds = sum(counts.values()), len(counts)
    scores = {r.doc_id: r for r in language_model_scores(rows, training).collect()}
    for row in rows.collect():
        words, got = [*(row.text or "").encode().lower().split(), None], scores[row.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in words)
        assert (got.n_tokens, got.n_known, got.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert got.base_score == pytest.approx(base)
    held_out = [r for i, r in scores.items() if i % 5 == 1 and i < 1000]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out)


def test_very_unlikely_words_keep_their_own_scores():
    weights = np.zeros((1, CLASSES), np.float32)
    weights[0, 1:3] = -100, -200
    model = ClassModel(np.zeros(0, np.uint64), weights, np.zeros(CLASSES, np.float32))
    found = _log_probabilities(model, np.zeros((1, 3), np.int64), np.array([0, 1, 2]))
    assert found == pytest.approx((np.array([0, -100, -200]) - np.log(CLASSES - 2)) / np.log(10), rel=1e-5)


def test_languages_of_held_out_texts(labelled, docs):
    net = fit_language_model(labelled.where("doc_id % 4 > 0"))
    rows = with_language(labelled.where("doc_id % 4 = 0"), net).collect()
    assert sum(r.lang_pred == r.lang for r in rows) > 0.95 * len(rows)
    odd = with_language(docs, net).collect()
    assert [r.lang_pred for r in odd if not any(map(str.isalpha, r.text or ""))] == ["und"] * 3
    named = labelled.withColumns({"score": F.lit("kept"), "_language": F.lit("kept")})
    assert in_known_language(named, net).where("score = 'kept' AND _language = 'kept'").count() == labelled.count()


def test_texts_stay_when_no_language_could_be_learnt(spark):
    rows = spark.createDataFrame([(1, "the river", None), (2, "12 !", None), (3, None, None), (4, "日本", None)], "doc_id long, text string, lang string")
    net = fit_language_model(rows)
    assert sorted(r.doc_id for r in in_known_language(rows, net).collect()) == [1, 4]
    assert [(r.lang_pred, r.score) for r in with_language(rows, net).collect()] == [("und", 0)] * 4


def test_quality_of_held_out_texts(labelled, docs):
    model = fit_quality_model(labelled.where("doc_id % 4 > 0"))
    rows = with_quality(labelled.where("doc_id % 4 = 0"), model).collect()
    assert all((r.score >= 0.7) == (r.quality == 1) for r in rows)
    odd = {r.doc_id: r.score for r in with_quality(docs, model).collect()}
    assert odd[0] == odd[7] == 0 and all(0 <= s <= 1 for s in odd.values())


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    model = LineModel(rng.normal(size=N_FEATURES), rng.normal(size=(2, 2)))
    counts, features = np.array([3, 0, 1, 5]), rng.normal(size=(9, N_FEATURES)) / 3
    found, _ = _chain(model, counts, features)
    expected = []
    for own in np.split(features, np.cumsum(counts)[:-1]):
        weights = {}
        for number in range(2 ** len(own)):
            labels = [number >> i & 1 for i in range(len(own))]
            weights[tuple(labels)] = math.exp(own[np.array(labels) == 1].sum(axis=0) @ model.features + sum(model.pairs[a, b] for a, b in zip(labels, labels[1:])))
        expected += [sum(w for labels, w in weights.items() if labels[i]) / sum(weights.values()) for i in range(len(own))]
    assert found == pytest.approx(expected)
