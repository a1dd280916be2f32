"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with at least `doc_id` (an integer) and `text`, and returns
one row per input row, with the operator's output columns appended. All operators follow these rules:

- Any column may be null. Null text is treated as an empty string.
- Duplicate rows and rows with duplicate or null IDs are treated as separate documents. Where order
  matters, rows are sorted by ID with nulls last, using a hash of the text as the tiebreaker.
- An output column overwrites an input column of the same name. All other columns pass through unchanged.
- Empty input produces an empty result with the usual schema.
- Text is always read in full. A task needs memory for a few megabytes of text, or for its longest document.
"""
