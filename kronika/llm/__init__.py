"""Operators that prepare a text corpus for training language models.

Each module holds one operator that takes DataFrames of documents
(``doc_id``, ``text`` and any further columns) and returns a DataFrame, plus
the job that applies it to the stored tables. Python code that runs inside
tasks works on whole Arrow batches; the package has to be importable on the
executors (installed there or sent with ``--py-files``).
"""
