"""Preparation of text corpora for language-model training.

Every module is one job over a table of documents (``doc_id``, ``text``, ``source`` and
any further columns), pages or conversations. Nothing else in the package imports it.
"""
