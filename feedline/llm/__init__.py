"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and any further columns) or web pages, with its own parameters, plus the job
that applies it to the tables of a folder. Nothing else in the library
depends on this package.
"""
