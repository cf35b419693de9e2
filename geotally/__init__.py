"""geotally: analytics over geotagged short messages (tweets) on Spark.

Every job is a lazy DataFrame plan built from Spark's built-in operators:
reports on where and when people tweet, word statistics, a Naive Bayes
classifier that predicts a message's place from its words, parsing and
quality checks for delivered tab-separated feed files, and streaming
versions of the running reports.
"""

__version__ = "0.1.0"
