"""Operators that prepare text corpora for training language models.

Each module holds one operator over a table of documents (``doc_id``, ``text``
and other columns); ``queries`` applies them to stored tables.  Nothing else in
the package imports this subpackage.
"""
