"""Streams over feeds stored in different ways, and times at the ends of their range.

All feed lines and names are made up for the tests.
"""

import datetime
import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from geotally.jobs import streams
from geotally.plans import classifier, feed, files, words
from geotally.schema import FEED_LINE_SCHEMA
from geotally.streaming import feed_stream as fs
from tests import fixtures
from tests.test_feed_and_files import GOOD, LINES, feed_df


def loaded_rows(spark, root):
    return sorted((r.file_name, r.line_no) for r in feed.read_loaded_tweets(spark, root).collect())


def test_stream_reads_a_file_a_folder_and_a_delivery_in_parts_alike(spark, tmp_path):
    lines = feed_df(spark, [GOOD] * 6 + LINES).persist()
    expected = [("incoming/f1.tsv", i) for i in range(9)]
    lines.coalesce(1).write.parquet(str(tmp_path / "one"))
    (single,) = (tmp_path / "one").glob("part-*.parquet")
    lines.repartition(4).write.parquet(str(tmp_path / "feed.parquet"))
    for name, source, files_at_once in (("a", single, None), ("b", tmp_path / "feed.parquet", None), ("c", tmp_path / "feed.parquet", 1)):
        root = str(tmp_path / name)
        fs.run_feed_stream(spark, str(source), root, {"country_counts": fs.country_counts}, files_at_once)
        assert loaded_rows(spark, root) == expected
        assert feed.read_quarantine(spark, root).count() == 5
        total = fs.running_total(spark, root, "country_counts", ["country_name"], "tweet_count")
        assert {r.country_name: r.tweet_count for r in total.collect()} == {"": 8, "Chile": 1}


def test_stream_adds_only_missing_lines_after_a_restart(spark, tmp_path):
    landing, root = tmp_path / "landing", str(tmp_path / "out")
    lines = feed_df(spark, [GOOD] * 5)
    for i, part in enumerate([F.col("line_no") < 3, F.col("line_no") >= 2]):
        lines.where(part).coalesce(1).write.parquet(str(landing / f"part={i}"))
        fs.run_feed_stream(spark, str(landing), root)
    assert loaded_rows(spark, root) == [("incoming/f1.tsv", i) for i in range(5)]


def test_stream_without_any_files_is_an_error(spark, tmp_path):
    (tmp_path / "tweet_feed_lines.parquet").mkdir()
    with pytest.raises(RuntimeError, match="no feed lines"):
        streams.stream_tweets_per_country(spark, str(tmp_path))


def test_winners_are_the_same_without_broadcasts(spark):
    training = fixtures.classifier_tweets(spark)
    queries = fixtures.queries(spark, ["red", "blue fish", "old sea boat", "zzz"])
    run = lambda: sorted((r.query_id, r.place_name, round(r.log_score, 9)) for r in classifier.classify_place(training, queries).collect())
    expected = run()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert run() == expected and expected
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_scans_read_and_keep_only_what_a_report_needs(spark, tmp_path, capsys):
    fixtures.tweets(spark).write.parquet(str(tmp_path / "t"))
    stored = spark.read.parquet(str(tmp_path / "t"))
    classifier.place_priors(stored).explain("formatted")
    assert "tweet_text" not in capsys.readouterr().out
    words.word_frequencies(stored, fixtures.stop_words(spark)).explain("formatted")
    assert "EqualTo(country_code,US)" in capsys.readouterr().out


def test_distinct_tokens_and_report_suite(spark, tmp_path):
    tweets = fixtures.tweets(spark)
    rows = words.distinct_tweet_tokens(tweets.where("tweet_id = 1000")).collect()
    assert len(rows) == 1 and sorted(rows[0][1]) == ["big", "tacos", "the"]
    suite = files.report_suite(tweets, fixtures.stop_words(spark), str(tmp_path / "suite"))
    counts = {r.report: r.row_count for r in suite.collect()}
    assert len(counts) == 8 and counts["dataset_summary"] == 1 and counts["tweets_per_country"] == 5


def test_late_lines_survive_restarts_and_repeats(spark, tmp_path):
    # Made-up lines: late, late again in another file, exactly a day old, early, malformed.
    def line(ms):
        return "\t".join([str(ms), *["x"] * 7, "0", "1", "text", "1.5", "2.5"])

    day, arrived = 86_400_000, datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)
    now = int(arrived.timestamp() * 1000)
    rows = [("f", arrived, i, line(now - day - d)) for i, d in enumerate([1, 500, 0, -5])] + [("f", arrived, 9, "bad")]
    again = [("f", arrived + datetime.timedelta(days=1), 0, line(now))]
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    for part in (rows[:1], rows + rows[1:2], again + [("g", arrived, 0, line(now))], again):
        spark.createDataFrame(part, FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        fs.append_late_lines(spark, source, root)
    found = {(r.file_name, r.line_no, r.utc_time, r.delay_seconds) for r in fs.read_late_lines(spark, root).collect()}
    assert found == {("f", 0, now - day - 1, 86400.001), ("f", 1, now - day - 500, 86400.5)}
    assert fs.read_late_lines(spark, root).count() == 2


@pytest.mark.parametrize("order", [[0, 1, 2], [2, 1, 0], [1, 2, 0]])
def test_the_earliest_delivery_counts_in_whatever_order_they_arrive(spark, tmp_path, order):
    # Made-up deliveries of one file; the earliest comes in two parts.
    early, later = datetime.datetime(2026, 1, 1), datetime.datetime(2026, 1, 9)
    chile = GOOD.split("\t")
    chile[1] = "Chile"
    parts = [[("f", early, 0, GOOD)], [("f", early, 1, GOOD)], [("f", later, i, "\t".join(chile)) for i in range(5)]]
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    reports = {"country_counts": fs.country_counts, "summary_parts": fs.summary_parts, "distinct_values": fs.distinct_values}
    for i in order:
        spark.createDataFrame(parts[i], FEED_LINE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        fs.run_feed_stream(spark, source, root, reports)
    assert loaded_rows(spark, root) == [("f", 0), ("f", 1)]
    total = fs.running_total(spark, root, "country_counts", ["country_name"], "tweet_count")
    assert [r.tweet_count for r in total.collect()] == [2]
    summary = fs.running_summary(spark, root).first()
    assert (summary.tweet_count, summary.country_count) == (2, 1)


def test_reports_straight_from_files(spark, tmp_path):
    # Made-up lines: the second has too few fields, the third a lone carriage return inside the text.
    line = "1704067200000\tIreland\tIE\tcity\tDublin\ten\tcat\tCat\t0\t30\t{}\t53.25\t-6.25"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.tsv").write_bytes((line.format("rain") + "\nshort\tline\n").encode())
    (tmp_path / "in" / "b.tsv").write_bytes((line.format("wet\rday") + "\n").encode())
    stop, out = fixtures.stop_words(spark), str(tmp_path / "out")
    found = {tuple(r)[:3]: r.value for r in files.reports_from_files(spark, str(tmp_path / "in"), stop, out).collect()}
    assert found["tweets_per_country", "Ireland", "tweet_count"] == 2
    assert found["peak_hour_per_country", "Ireland", "local_hour"] == 0
    assert found["dataset_summary", "", "max_latitude"] == 53.25
    assert set(os.listdir(out)) == set(files.REPORTS)
    with pytest.raises(AnalysisException):
        files.reports_from_files(spark, str(tmp_path / "in"), stop, out)
