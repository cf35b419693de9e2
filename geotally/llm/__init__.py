"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any other columns); :mod:`geotally.llm.reports` applies them to the stored
``documents`` table. Work inside tasks is done on numpy arrays of a few
megabytes, so memory does not depend on the size of the corpus.
"""
