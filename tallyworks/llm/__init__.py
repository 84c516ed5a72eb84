"""Text corpus preparation for language model training: filtering, deduplication, mixing and tokenization.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. They handle
edge cases consistently:

- Null text is treated as empty, invalid UTF-8 bytes are decoded as U+FFFD, and text is never truncated.
- Reports have one row per input row, so an empty input produces an empty report.
- A null ``doc_id`` is a valid id and sorts last. Rows with the same id but different text are distinct
  documents. Each operator documents how it handles rows with the same id and text.
- Other columns are ignored regardless of name. Filters pass them through unchanged.

Nothing else in the library depends on this package.
"""
