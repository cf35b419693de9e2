"""Run one job by name and write its rows as a tab-separated report.

    spark-submit --py-files geotally.zip -m geotally top_words_per_city /data/tweets /out/top_words
    python -m geotally --list

Tweets in tab-separated files are imported into a tables folder first, and a
text file can be classified against it:

    python -m geotally import_tweets /data/tweets --tweets tweets.tsv --stop-words stop_words.txt
    python -m geotally classify_text_file /data/tweets /out/places --texts texts.txt

The eight standard reports can also be made from such files directly; the only folder is that of the reports:

    python -m geotally reports_from_files /out/reports --tweets tweets.tsv --stop-words stop_words.txt

The tables folder holds ``geo_tweets``, ``tweet_feed_lines``, ``stop_words``
and ``query_texts`` as Parquet. The output folder must not exist.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from geotally.jobs import classify, feed, reports, streams, text_files
from geotally.session import configure
from geotally.sinks.tsv import write_tsv

_MODULES = (reports, classify, feed, streams)


def jobs() -> dict:
    """Every public job function of :mod:`geotally.jobs`, by name."""
    out = {}
    for module in _MODULES:
        for name in dir(module):
            fn = getattr(module, name)
            if callable(fn) and not name.startswith("_") and getattr(fn, "__module__", "") == module.__name__:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="geotally", description="Run a geotally job.")
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("tables_dir", nargs="?", help="folder of the Parquet tables; reports_from_files: of the reports")
    parser.add_argument("output", nargs="?", help="folder for the TSV report; omitted: print the rows")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tweets", help="import_tweets, reports_from_files: tab-separated tweet file or folder")
    parser.add_argument("--stop-words", help="import_tweets, reports_from_files: file with one stop word a line")
    parser.add_argument("--skip-malformed", action="store_true", help="import_tweets: leave malformed lines out")
    parser.add_argument("--texts", help="classify_text_file: file with one text a line")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list or not args.job:
        print("\n".join(sorted([*registry, "import_tweets", "classify_text_file", "reports_from_files"])))
        return 0
    known = (
        args.job in registry
        or args.job == "import_tweets" and args.tweets
        or args.job == "classify_text_file" and args.texts and args.output
        or args.job == "reports_from_files" and args.tweets and args.stop_words
    )
    if not known or not args.tables_dir:
        parser.error("give a job from --list, a tables folder and the files that the job reads and writes")
    spark = configure(SparkSession.builder.appName(f"geotally-{args.job}")).getOrCreate()
    if args.job == "import_tweets":
        on_malformed = "drop" if args.skip_malformed else "fail"
        text_files.import_tweets(spark, args.tweets, args.tables_dir, args.stop_words, on_malformed)
        return 0
    if args.job == "classify_text_file":
        text_files.classify_text_file(spark, args.tables_dir, args.texts, args.output)
        return 0
    if args.job == "reports_from_files":
        text_files.reports_from_files(spark, args.tweets, args.stop_words, args.tables_dir)
        return 0
    result = registry[args.job](spark, args.tables_dir)
    if args.output:
        write_tsv(result, args.output, single_file=False, escape=True)
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
