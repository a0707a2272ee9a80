"""Operators that prepare a text corpus for training language models.

Except for conversation repair, all operators take a DataFrame of documents with an integer ``doc_id`` and a ``text``
column, and follow these rules:

- Text is never truncated. Null text is treated as an empty string.
- Other columns pass through unchanged. An output column overwrites any input column with the same name.
- IDs may be null or duplicated. Rows are identified by ID and text together, and duplicates get identical results.
  Only mixing and sharding handle each duplicate separately, which is required to reach their target totals.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
