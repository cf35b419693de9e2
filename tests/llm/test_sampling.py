"""The bounded samples that models are trained on."""

from pyspark.sql import functions as F

from geotally.llm.storage import hashed_sample


def test_sample_holds_the_smallest_hashes(spark):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    expected = rows.orderBy(F.xxhash64("doc_id")).limit(300).collect()
    assert hashed_sample(rows, 300) == expected
    assert hashed_sample(rows.repartition(7), 300) == expected


def test_small_and_empty_tables_are_taken_whole(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (2, "b")], "doc_id long, text string")
    assert sorted(map(str, hashed_sample(rows, 10))) == sorted(map(str, rows.collect()))
    assert hashed_sample(rows.where("false"), 10) == []
