"""Operators that turn a raw text corpus into training data for language models.

They read ``doc_id bigint`` and ``text string`` from a DataFrame of documents. Null text is treated as empty,
and words are delimited by ASCII whitespace. Nothing else in the library depends on this package.
"""
