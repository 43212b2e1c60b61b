"""Text corpus preprocessing for LLM training.

The operators take DataFrames, typically of documents with ``doc_id`` and ``text`` columns. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty, and invalid UTF-8 is replaced with U+FFFD. Text is never truncated.
- Null IDs are passed through, and duplicate input rows produce duplicate output rows.
- An empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Operators that filter or edit documents
  pass them through unchanged.

Nothing else in the library imports this package.
"""
