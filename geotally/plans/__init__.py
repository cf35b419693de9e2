"""End-to-end jobs over DataFrames: reports, classifier, feed loading."""
