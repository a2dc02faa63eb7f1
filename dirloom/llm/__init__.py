"""Operators that prepare text corpora for training language models.

Each module holds one operator with a DataFrame-to-DataFrame interface and, beside it,
the job that applies it to the shared tables. Nothing else in the library imports them.
"""
