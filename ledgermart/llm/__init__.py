"""Prepare text corpora for training language models: deduplicate, filter, score, format and pack.

Operators take a DataFrame of *documents* with an integer `doc_id` and a string `text`. Unless
documented otherwise:

- Null text is treated as empty, texts are never truncated, and empty input gives empty output.
- Every row is a document, even if its id is null or duplicated. When ordering by id, nulls sort
  last.
- Reports ignore all other columns, regardless of name. Operators that return documents pass other
  columns through, except those overwritten by an output column.

Words and shingles are compared by 64-bit hashes.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
