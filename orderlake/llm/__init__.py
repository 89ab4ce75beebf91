"""Operators that prepare text collections for training language models.

Each module holds one operator. It takes a table of documents (by default an
id column ``doc_id`` and a text column ``text``), and ``jobs.py`` applies the
operators to the ``documents`` table of a source folder.
"""
