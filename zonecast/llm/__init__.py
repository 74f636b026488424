"""Operators that turn a raw text corpus into training data for language models.

A *documents* table has an integer ``doc_id`` column and a ``text`` column; some operators also read
``lang`` and ``source``. Unless an operator documents otherwise:

* Null text is treated as an empty string, and invalid UTF-8 bytes are decoded as U+FFFD. Text is
  processed in full, regardless of length.
* ``doc_id`` may be null or duplicated. A document is identified by the composite key of id and text,
  and rows with the same key get the same result.
* A report has one row per input row, so empty input produces an empty report.
* Columns that an operator does not reference are never read. Reports drop them, and filters pass
  them through unchanged, regardless of their names.

Nothing outside this package imports it.
"""
