"""Preparation of text corpora for training language models.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless documented
otherwise, all operators handle these edge cases the same way:

- Null text is treated as an empty string. Text of any length is processed without truncation.
- Every input row is a document, even if its ID is null or duplicated, or the entire row is a
  duplicate. A result with one row per document therefore has the same row count as the input.
- Empty input produces an empty result with the usual schema.
- Extra columns, regardless of name, are ignored by operators that report on documents and passed
  through unchanged by operators that filter or transform them.
"""
