"""Prepare text corpora for language model training: scoring, filtering, deduplication and packing.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless
documented otherwise, all operators follow these rules:

- Null text is treated as an empty string. Text is never truncated, regardless of length.
- A null `doc_id` is passed through like any other value.
- Every input row is processed, so duplicate rows produce duplicate results.
- Empty input produces an empty result with the same output schema.
- Other columns are never read, regardless of name. Filters pass them through unchanged.
"""
