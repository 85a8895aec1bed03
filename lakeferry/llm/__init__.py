"""Operators that turn a table of raw documents into training data for language models.

Operators read ``doc_id`` and ``text``, and some also read ``lang`` or ``source``. Each selects its input columns
first, so extra columns cannot cause name collisions. Empty input produces an empty result with the usual schema,
and texts are never truncated on read. Nothing else in the library depends on this package.
"""
