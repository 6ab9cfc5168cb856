"""Operators that prepare a text corpus for training language models.

All operators take a document table with an integer ``doc_id`` and a ``text`` column, and follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Documents are ordered by ``doc_id``, nulls last. Rows with the same id but different text are distinct documents,
  ordered by text hash. Rows with the same id and text count as one document, and each row receives its result.
- Other columns pass through unchanged, unless overwritten by an output column of the same name.
"""
