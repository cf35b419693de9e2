"""Feed parsing, quarantine, resumable loading, streaming and TSV files.

The feed lines below are made up for the tests, including the malformed ones.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from geotally.plans import feed, files
from geotally.schema import FEED_LINE_SCHEMA
from geotally.sources.feed import parse_feed_lines, quarantine_feed_lines, raw_feed_lines
from geotally.streaming import feed_stream as fs
from tests import fixtures


def line(*fields):
    return "\t".join(str(f) for f in fields)


GOOD = line(1704067200000, "", "US", "city", "Austin, TX", "en", "ann", "Ann", -21600, 10, '"hola  there ', "-0.00012345", "-97.75")
LINES = [
    GOOD,
    GOOD + "\textra",
    line(1704067200000, "Chile", "CL", "city", "Santiago", "es", "fay", "Fay", " -10800", "1.2k", "sol", " 12.5", "-70.5\r"),
    line(1704067200000, "Chile", "CL", "city", "Santiago", "es", "fay", "Fay", "", "", "sol", "12.5"),
    "",
    "﻿" + GOOD,
    line(1704067200000, "Chile", "CL", "city", "Santiago", "es", "fay", "Fay", 0, 0, "sol", "abc", "1"),
    line(1704067200000, "Chile", "CL", "city", "Santiago", "es", "fay", "Fay", 0, 0, "sol", "1", "41,25"),
]
T0 = dt.datetime(2024, 1, 2, 3, 4, 5)


def feed_df(spark, lines=LINES, file_name="incoming/f1.tsv", received=T0):
    rows = [(file_name, received, i, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, FEED_LINE_SCHEMA)


def test_parse_keeps_strings_exact_and_pads_numbers(spark):
    rows = parse_feed_lines(feed_df(spark), "drop").orderBy("line_no").collect()
    assert [r.line_no for r in rows] == [0, 1, 2]
    assert rows[0].country_name == "" and rows[0].tweet_text == '"hola  there '
    assert rows[0].latitude == -0.00012345
    assert rows[2].timezone_offset == -10800 and rows[2].number_of_friends is None
    assert rows[2].latitude == 12.5 and rows[2].longitude == -70.5


def test_quarantine_reasons_in_check_order(spark):
    got = {r.line_no: r.reason for r in quarantine_feed_lines(feed_df(spark)).collect()}
    assert got == {3: "field_count", 4: "field_count", 5: "utc_time", 6: "latitude", 7: "longitude"}


def test_fail_policy_raises_on_a_malformed_line(spark):
    with pytest.raises(Exception, match="malformed feed line"):
        parse_feed_lines(feed_df(spark), "fail").collect()


def test_raw_fields_keep_text_as_is(spark):
    rows = raw_feed_lines(feed_df(spark)).orderBy("line_no").collect()
    assert rows[0].latitude == "-0.00012345"
    assert rows[2].longitude == "-70.5\r"
    assert rows[5 - 2].utc_time.startswith("﻿")


def test_validation_report_counts_lines_per_delivery(spark):
    row = feed.feed_validation_report(feed_df(spark)).first()
    assert (row.line_count, row.valid_count, row.invalid_count) == (8, 3, 5)
    assert row.late_count == 3  # all valid lines are days older than the delivery


def deliveries(spark):
    later = T0 + dt.timedelta(days=3)
    return (
        feed_df(spark, LINES[:3], "incoming/a.tsv", T0)
        .unionByName(feed_df(spark, LINES[:2], "incoming/b.tsv", T0 + dt.timedelta(hours=1)))
        .unionByName(feed_df(spark, LINES[:1], "incoming/a.tsv", later))
    )


def test_incremental_load_resumes_and_ignores_unrecorded_attempts(spark, tmp_path):
    root = str(tmp_path / "load")
    lines = deliveries(spark)
    feed.load_new_feed_files(spark, lines, root, max_files=1)
    # An attempt cut short before its record: its rows must stay invisible.
    pending = feed.pending_deliveries(spark, lines, root)
    partial = f"{root}/tweets/load_id=1/attempt=acrashed"
    parse_feed_lines(lines.join(pending, ["file_name", "received_at"], "left_semi"), "drop").select(
        *feed.LOADED_COLUMNS
    ).write.parquet(partial)
    feed.load_new_feed_files(spark, lines, root)
    feed.load_new_feed_files(spark, lines, root)
    rows = sorted((r.file_name, r.line_no) for r in feed.read_loaded_tweets(spark, root).collect())
    assert rows == [("incoming/a.tsv", 0), ("incoming/a.tsv", 1), ("incoming/a.tsv", 2), ("incoming/b.tsv", 0), ("incoming/b.tsv", 1)]


def test_merge_is_idempotent(spark):
    tweets = fixtures.tweets(spark)
    once = feed.merge_into_tweets(tweets, feed_df(spark))
    twice = feed.merge_into_tweets(once.withColumn("tweet_id", F.lit(0).cast("long")), feed_df(spark))
    assert once.count() == twice.count() == 7 + 2


def test_stream_restarts_without_loss_or_double_counting(spark, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "stream")
    lines = deliveries(spark)
    parts = [
        lines.where((F.col("file_name") == "incoming/a.tsv") & (F.col("received_at") == T0)),
        lines.where(F.col("file_name") == "incoming/b.tsv"),
        lines.where((F.col("file_name") == "incoming/a.tsv") & (F.col("received_at") > T0)),
    ]
    derived = {"country_counts": fs.country_counts}
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(landing / f"delivery={i}"))
        # Each run processes what has arrived and stops, like a restart.
        fs.run_feed_stream(spark, str(landing), root, derived, max_files_per_trigger=1)
    fs.run_feed_stream(spark, str(landing), root, derived)
    loaded = feed.read_loaded_tweets(spark, root)
    assert loaded.count() == 5
    counts = {r.country_name: r.tweet_count for r in fs.running_total(spark, root, "country_counts", ["country_name"], "tweet_count").collect()}
    assert counts == {"": 4, "Chile": 1}


def test_prediction_export_round_trip(spark, tmp_path):
    training = fixtures.classifier_tweets(spark)
    qs = fixtures.queries(spark, ["red", "zzz", "fish"])
    back = files.prediction_export(training, qs, str(tmp_path / "pred"))
    assert sorted((r.query_id, r.place_name, round(r.score, 9)) for r in back.collect()) == [
        (0, "A", 0.25), (0, "B", 0.25), (2, "A", 0.25)
    ]


def test_routing_puts_every_line_in_one_table(spark, tmp_path):
    feed.route_feed_lines(feed_df(spark), str(tmp_path / "tweets"), str(tmp_path / "quarantine"))
    valid = spark.read.parquet(str(tmp_path / "tweets")).select("line_no").collect()
    bad = spark.read.parquet(str(tmp_path / "quarantine")).select("line_no").collect()
    assert sorted(r.line_no for r in valid + bad) == list(range(len(LINES)))
    assert sorted(r.line_no for r in valid) == [0, 1, 2]


def test_classify_text_file_writes_place_and_score_per_winner(spark, tmp_path):
    texts = tmp_path / "texts.txt"
    texts.write_text("red\nzzz\nfish\n")
    out = tmp_path / "predictions"
    rows = files.classify_text_file(fixtures.classifier_tweets(spark), str(texts), str(out))
    assert sorted((r.line_no, r.place_name, round(r.score, 9)) for r in rows.collect()) == [
        (0, "A", 0.25), (0, "B", 0.25), (2, "A", 0.25)
    ]
    lines = [line for p in sorted(out.glob("part-*")) for line in p.read_text().splitlines()]
    assert lines == ["A\t0.25", "B\t0.25", "A\t0.25"]
    with pytest.raises(Exception):
        files.classify_text_file(fixtures.classifier_tweets(spark), str(texts), str(out))
