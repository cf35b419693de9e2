"""Byte-pair encoding and decoding, held against the tiktoken library. All texts are made up for the tests."""

import base64
import hashlib
import os
import random

import pytest
import tiktoken

from geotally.llm import reports
from geotally.llm.byte_pairs import SPLIT_PATTERN, BytePairs, read_ranks, with_decoded_bytes, with_token_ids
from geotally.llm.storage import read_documents

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
TEXTS = [
    None, "", " ", "  two  spaces ", "\n\nlines\n", "don't we'll x86_64 != ->", "日本 語 😀😀", "a\tb\r\nc\x0b\x00", "a  b\x85",
    "<|endoftext|> x", "na" * 3000, "a" * 700, "the cat sat on the mat " * 400, "the cat", "the cat",
]


@pytest.fixture(scope="module")
def library():
    with open(RANKS, "rb") as file:
        ranks = read_ranks(file.read())
    return tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_on_random_texts(library):
    rng = random.Random(3)
    texts = ["".join(rng.choice("aAbsStTreRE'’.,;& \n\t▁éÉ́ßç»«1٣<|中😀\r\x85") for _ in range(rng.randint(0, 90))) for _ in range(4000)]
    with open(RANKS, "rb") as file:
        found = BytePairs(read_ranks(file.read())).encode(texts)
    assert [i.tolist() for i in found] == library.encode_ordinary_batch(texts, num_threads=1)


def test_ties_take_the_leftmost_pair():
    ranks = {bytes([b]): b for b in range(256)} | {b"aa": 256, b"aaa": 257, b"ab": 258}
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for text in ["a" * n for n in range(1, 20)] + ["aaab" * 5, "baaaab"]:
        assert BytePairs(ranks).encode([text])[0].tolist() == library.encode_ordinary(text)


def test_incomplete_ranks_are_refused():
    with pytest.raises(ValueError, match="255 of the 256"):
        BytePairs(read_ranks(base64.b64encode(b"a") + b" 0\n"))


def test_columns_and_round_trip(spark, library):
    rows = [(i, t, "mine", [i]) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, decoded string, token_ids array<int>")
    found = with_decoded_bytes(with_token_ids(docs, RANKS), RANKS)
    assert found.columns == ["doc_id", "text", "token_ids", "n_tokens", "decoded"]
    for row in found.collect():
        assert row.token_ids == library.encode_ordinary(row.text or "") and row.n_tokens == len(row.token_ids)
        assert bytes(row.decoded) == (row.text or "").encode()
    assert with_token_ids(docs.limit(0), RANKS).count() == 0
    missing = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert bytes(with_decoded_bytes(missing, RANKS).first().decoded) == b""


def test_report_of_the_stored_documents(spark, library):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    found = {r.doc_id: r for r in reports.byte_pair_ids(spark, tables).collect()}
    texts = {r.doc_id: r.text or "" for r in read_documents(spark, tables).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        ids = library.encode_ordinary(text)
        expected = (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        assert (found[doc_id].n_tokens, found[doc_id].ids_sha256, found[doc_id].decoded_sha256) == expected
