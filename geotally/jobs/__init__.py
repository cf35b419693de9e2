"""Runnable jobs: each takes a session and a folder of the stored Parquet
tables (``geo_tweets``, ``tweet_feed_lines``, ``stop_words``,
``query_texts``) and returns its result as a DataFrame.

Jobs that write files put them in a fresh folder below the session's
``spark.checkpoint.dir`` (see :func:`geotally.session.new_output_dir`).
"""
