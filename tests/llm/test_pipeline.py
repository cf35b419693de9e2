"""The corpus pipeline over small stored tables. All texts are made up for the test."""

import random

import corpus_pipeline


def test_stages_drop_copies_and_benchmark_passages(spark, tmp_path):
    rng = random.Random(1)
    vocabulary = [f"w{rng.randrange(10**6):x}" for _ in range(400)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    clean, passage, item = [text(80) for _ in range(6)], text(30), text(15)
    texts = [*clean, clean[0], text(50) + " " + passage, text(50) + " " + passage, text(30) + " " + item, None, "123"]
    rows = [(i, t, "en" if i % 2 else "xx", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {0, 1, 2, 3, 4, 5, 7, 8}
    assert got[7].text.endswith(passage) and len(got[8].text.split()) == 50 and got[8].n_chars == len(got[8].text)
    assert all(r.restored and r.piece_ids for r in got.values())
