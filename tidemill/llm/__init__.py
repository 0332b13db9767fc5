"""Operators that turn a raw text corpus into training data for language models.

Operators take a DataFrame of documents and read only ``doc_id`` and ``text``, ignoring all other columns
regardless of name. Null text is treated as empty, texts are read in full regardless of length, and empty
input produces empty output. Filters preserve the input columns. Each operator documents how it handles
ties, null IDs and duplicate rows. :mod:`tidemill.llm.jobs` applies the operators to a directory of datasets.
"""
