"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a DataFrame with an integer `doc_id` and a string
`text` column and returns one row per input row. All operators handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces an empty result.
- Other columns are ignored, so their names cannot collide with output columns.
- IDs may be null or duplicated. A document is identified by a composite key of its ID and text,
  returned in the `key` column. Documents are ordered by ID (nulls last), then by a hash of the
  text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
