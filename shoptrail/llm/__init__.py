"""Operators that prepare a text corpus for training language models.

They take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise, edge cases are handled as follows:

- Null text is treated as empty, and text is never truncated.
- Reports have one row per input row, including duplicate rows and rows with a null ``doc_id``.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Reports omit them, and functions that
  drop documents pass them through unchanged.
"""
