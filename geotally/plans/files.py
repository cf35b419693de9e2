"""Jobs that write files: reports, predictions, stored models.

Every writer refuses an existing folder unless asked to overwrite, and every
job reads back what it wrote, so the returned rows are the stored ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from geotally.operators import naive_bayes as nb
from geotally.plans import activity, places, summary, words
from geotally.plans.classifier import classify_place, fit_place_model, model_table, update_model
from geotally.plans.feed import read_if_present
from geotally.schema import TWEET_FIELDS
from geotally.session import shared_dir
from geotally.sinks.tables import stored
from geotally.sinks.tsv import read_tsv_lines, read_tsv_report, unescaped, write_tsv
from geotally.sources.text_files import read_query_file
from geotally.sources.tsv import read_tweets_tsv


def tsv_export(tweets: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write tweets per country as one ordered TSV part file and read its lines back."""
    report = places.tweets_per_country(tweets)
    write_tsv(report, path, order_by=[F.col("tweet_count").desc(), F.col("country_name").asc()], overwrite=overwrite)
    return read_tsv_lines(tweets.sparkSession, path)


def prediction_export(tweets: DataFrame, queries: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Write ``query_id<TAB>place_name<TAB>score`` for every winner; read them back typed.

    A query without winners writes no line.
    """
    wins = classify_place(tweets, queries).select("query_id", "place_name", "score")
    write_tsv(wins, path, order_by=["query_id", "place_name"], overwrite=overwrite, single_file=False, escape=True)
    return read_predictions(tweets.sparkSession, path)


def read_predictions(spark: SparkSession, path: str) -> DataFrame:
    """Typed rows of a predictions file written by :func:`prediction_export`."""
    fields = F.split(F.col("line"), "\t", -1)
    return read_tsv_lines(spark, path).select(
        F.get(fields, 0).cast("long").alias("query_id"),
        unescaped(F.get(fields, 1)).alias("place_name"),
        F.get(fields, 2).cast("double").alias("score"),
    )


def classify_text_file(tweets: DataFrame, text_path: str, output_path: str, overwrite: bool = False) -> DataFrame:
    """Classify every line of a text file and write ``place<TAB>score`` per winner.

    Lines are numbered from zero; the output is ordered by line then place,
    and the returned rows are ``(line_no, place_name, score)``.
    """
    spark = tweets.sparkSession
    queries = read_query_file(spark, text_path)
    wins = classify_place(tweets, queries).select(F.col("query_id").alias("line_no"), "place_name", "score")
    # The written lines carry no line number, so the winners are checkpointed to
    # the shared folder once and both written and returned from there.
    shared_dir(spark)
    wins = wins.checkpoint()
    in_order = wins.orderBy("line_no", "place_name").select("place_name", "score")
    write_tsv(in_order, output_path, overwrite=overwrite, single_file=False, escape=True)
    return wins


def model_export(tweets: DataFrame, path: str, overwrite: bool = False) -> DataFrame:
    """Fit the place model once, store its two tables and return the stored priors."""
    nb.save(fit_place_model(tweets), path, overwrite)
    return nb.load(tweets.sparkSession, path).priors


def incremental_model_update(
    spark: SparkSession, model_path: str, new_rows: DataFrame, output_path: str
) -> DataFrame:
    """Add new training rows to a stored model and store the updated counts.

    ``new_rows`` needs ``file_name``, ``place_name`` and ``tweet_text``. The
    names of the files that a model has counted are stored with it, and their
    rows are skipped, so a file counts once however often it is offered.
    Returns the updated word counts with each place's tweet count, read back
    from storage.
    """
    counted = read_if_present(spark, f"{model_path}/counted_files")
    if counted is not None:
        new_rows = new_rows.join(counted, "file_name", "left_anti")
    updated = update_model(nb.load(spark, model_path), new_rows)
    nb.save(updated, output_path)
    names = new_rows.select("file_name").distinct()
    names = names if counted is None else names.unionByName(counted)
    names.write.mode("errorifexists").parquet(f"{output_path}/counted_files")
    return model_table(nb.load(spark, output_path))


# The eight standard reports, each with the order its file is written in
# ("-name" sorts descending).
REPORTS: dict[str, tuple[Callable[..., DataFrame], list]] = {
    "dataset_summary": (lambda t, s: summary.dataset_summary(t), []),
    "tweets_per_country": (lambda t, s: places.tweets_per_country(t),
                           ["-tweet_count", "country_name"]),
    "country_centroids": (lambda t, s: places.country_centroids(t), []),
    "peak_hour_per_country": (lambda t, s: activity.peak_hour_per_country(t), []),
    "tweets_per_city": (lambda t, s: places.tweets_per_city(t),
                        ["-tweet_count", "place_name"]),
    "word_frequencies": (lambda t, s: words.word_frequencies(t, s),
                         ["-word_count", "word"]),
    "top_words_per_city": (lambda t, s: words.top_words_per_city(t, s), ["place_name", "word_rank"]),
    "sql_summary": (lambda t, s: summary.sql_summary(t), []),
}


def report_suite(tweets: DataFrame, stop_words: DataFrame, root: str) -> DataFrame:
    """Write the eight standard reports, each to ``root/<report>`` as one TSV file.

    Fails on an existing folder and stops at the first report that fails.
    Returns ``(report, row_count)`` with the lines each report wrote.
    """
    spark = tweets.sparkSession
    counts = []
    for name, (build, order) in REPORTS.items():
        path = f"{root.rstrip('/')}/{name}"
        sort = [F.col(o[1:]).desc() if o.startswith("-") else F.col(o).asc() for o in order]
        write_tsv(build(tweets, stop_words), path, order_by=sort or None, escape=True)
        counts.append(spark.read.text(path, lineSep="\n").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("report"), "row_count"))
    result = counts[0]
    for c in counts[1:]:
        result = result.unionByName(c)
    return result


def reports_from_files(spark: SparkSession, tweets_path: str, stop_words: DataFrame, root: str) -> DataFrame:
    """The eight standard reports straight from a file, or folder of files, of tab-separated tweets.

    Malformed lines are skipped. The files are parsed once, into a table in the
    shared folder from which every report reads only its columns. Each report
    is written as by :func:`report_suite`; returned are the values of all of
    them, as :func:`measures` lays them out.
    """
    tweets = stored(read_tweets_tsv(spark, tweets_path, "drop").select(*TWEET_FIELDS), "parsed-tweets")
    report_suite(tweets, stop_words, root)
    result = None
    for name, (build, _) in REPORTS.items():
        report = read_tsv_report(spark, f"{root.rstrip('/')}/{name}", build(tweets, stop_words).schema, escape=True)
        rows = measures(report, name)
        result = rows if result is None else result.unionByName(rows)
    return result


def measures(report: DataFrame, name: str) -> DataFrame:
    """``(report, item, metric, value)``: one row for each row and numeric column of a report.

    ``item`` is the row's text columns in order, joined by a tab.
    """
    texts = [f.name for f in report.schema.fields if isinstance(f.dataType, T.StringType)]
    numbers = [c for c in report.columns if c not in texts]
    values = F.array(*(F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in numbers))
    item = F.concat_ws("\t", *(F.coalesce(F.col(c), F.lit("")) for c in texts))
    return report.select(F.lit(name).alias("report"), item.alias("item"), F.inline(values))
