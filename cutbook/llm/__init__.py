"""Operators that prepare a text corpus for training a language model.

All operators take a table with `doc_id` and `text` columns and follow these conventions:

- Null text is treated as empty, and text is never truncated.
- A document is identified by its ID and text. Rows that match on both are one document and get
  one result. Rows that share only an ID are different documents.
- Documents are ordered by ID, nulls last, and then by text hash.
- Other columns never affect results. Operators that add columns overwrite existing columns of the
  same name; filters return the input columns unchanged.
- Empty input produces an empty result.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
