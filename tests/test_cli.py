"""The command-line runner finds every job and runs one."""

import pytest

from geotally.__main__ import main
from tests import fixtures
from tests.conftest import data_dir


def report_lines(folder):
    return [line for p in sorted(folder.glob("part-*")) for line in p.read_text().splitlines()]


def test_reports_and_classifier_run_from_text_files(spark, tmp_path):
    # Made-up tweets; the second file's line ends hold a carriage return.
    rows = [fields for copies, *fields in fixtures.REPORT_ROWS for _ in range(copies)]
    (tmp_path / "in").mkdir()
    for name, part, end in (("a.tsv", rows[:20], "\n"), ("b.tsv", rows[20:], "\r\n")):
        (tmp_path / "in" / name).write_bytes("".join("\t".join(map(str, r)) + end for r in part).encode())
    (tmp_path / "stop.txt").write_text("the\n")
    (tmp_path / "texts.txt").write_text("chai\nunknown\nGO sox,\n")
    tables = str(tmp_path / "tables")
    stop, texts = str(tmp_path / "stop.txt"), str(tmp_path / "texts.txt")
    assert main(["import_tweets", tables, "--tweets", str(tmp_path / "in"), "--stop-words", stop]) == 0

    assert main(["tweets_per_country", tables, str(tmp_path / "countries")]) == 0
    counts = {tuple(line.split("\t")) for line in report_lines(tmp_path / "countries")}
    assert counts == {("United States", "12"), ("India", "11"), ("Ireland", "10"), ("", "1"), ("Chile", "1")}
    assert spark.read.parquet(f"{tables}/geo_tweets.parquet").select("tweet_id").distinct().count() == len(fixtures.REPORT_ROWS)

    assert main(["classify_text_file", tables, str(tmp_path / "places"), "--texts", texts]) == 0
    assert [line.split("\t")[0] for line in report_lines(tmp_path / "places")] == ["Pune", "Boston, MA"]


def test_malformed_lines_stop_an_import_unless_skipped(spark, tmp_path):
    good = "\t".join(map(str, fixtures.REPORT_ROWS[0][1:]))
    (tmp_path / "t.tsv").write_text(f"{good}\nnot a tweet\n")
    with pytest.raises(Exception, match="malformed"):
        main(["import_tweets", str(tmp_path / "a"), "--tweets", str(tmp_path / "t.tsv")])
    assert main(["import_tweets", str(tmp_path / "b"), "--tweets", str(tmp_path / "t.tsv"), "--skip-malformed"]) == 0
    assert spark.read.parquet(str(tmp_path / "b" / "geo_tweets.parquet")).count() == 1


def test_runs_a_job_into_a_report_folder(spark, tmp_path):
    out = tmp_path / "top"
    assert main(["top_cities", data_dir("sf0.001"), str(out)]) == 0
    lines = [line for p in sorted(out.glob("part-*")) for line in p.read_text().splitlines()]
    assert sorted(line.split("\t")[0] for line in lines) == ["1", "2", "3", "4", "5"]
