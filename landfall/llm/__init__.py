"""Operators that prepare text corpora for training language models.

Every module holds one operator on DataFrames of documents
(``doc_id, text, lang, source, n_chars``) or web pages
(``page_id, url, html``); :mod:`landfall.llm.queries` applies each to the
tables of one folder.
"""
