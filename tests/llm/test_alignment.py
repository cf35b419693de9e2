"""Alignment of two tokenizers against a plain count over all pairs of tokens. All texts are made up for the tests."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from geotally.llm.alignment import gallop, token_alignments

FOLDER = os.environ["TOKENIZER_DIR"]
TEXTS = [
    None, "", " ", "the cat sat on the mat", "the cat sat on the mat", "don't  stop\n\nnow\t!", "日本 語 😀😀 é́", "▁marked", "a" * 500,
    "<|endoftext|> <s> <0x0A>", "nul\x00  x", "the quick brown fox " * 300, "Wörter über Straßen, déjà vu; 12345 67.", "\n", "x",
]


@given(st.lists(st.integers(0, 3000), min_size=1, max_size=400, unique=True), st.lists(st.integers(0, 3000), max_size=400, unique=True))
@settings(max_examples=200, deadline=None)
def test_galloping_finds_the_first_not_smaller(among, wanted):
    among, wanted = np.sort(among), np.sort(np.array(wanted, int))
    wanted = wanted[wanted <= among[-1]]
    assert gallop(wanted, among).tolist() == np.searchsorted(among, wanted).tolist()


def spans(sizes):
    ends = np.cumsum(sizes).tolist()
    return list(zip([0, *ends], ends))


def expected(texts):
    """Per text: tokens, groups and links, by comparing every token of one kind with every one of the other."""
    library = tokenizers.Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    library.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    # The characters that stand for bytes in the vocabulary: printable ones for themselves, then those from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found, counts = [], Counter()
    for text in texts:
        a = library.encode(" " + (text or ""), add_special_tokens=False).ids
        b = pieces.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in library.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == b" " + text.encode():
            found.append(([], [], [], ""))
            continue
        spans_a, spans_b = spans(list(map(len, bytes_a))), spans(list(map(len, bytes_b)))
        links = [(a[i], b[j]) for i, (s, e) in enumerate(spans_a) for j, (t, f) in enumerate(spans_b) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in spans_a} & {e for _, e in spans_b}):
            groups.append("|".join(",".join(str(i) for i, (s, e) in zip(ids, at) if start <= s and e <= end) for ids, at in ((a, spans_a), (b, spans_b))))
            start = end
        counts.update(links)
        found.append((a, b, links, ";".join(groups)))
    highest = defaultdict(int)
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (len(a), len(b), groups.count("|"), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), groups)
        for a, b, links, groups in found
    ]


@pytest.mark.parametrize("texts", [TEXTS, [None, ""], []])
def test_alignments_equal_a_plain_comparison(spark, texts):
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, pair long")
    rows = token_alignments(docs, f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model").collect()
    assert [tuple(r)[1:] for r in sorted(rows)] == expected(texts)
