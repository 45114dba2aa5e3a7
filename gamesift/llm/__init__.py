"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with the columns `doc_id` and `text`. Unless documented otherwise:

- Null text is treated as an empty string. Input text is never truncated.
- Reports have a fixed schema and one row per input row, so empty input produces an empty report. Filters preserve
  the input columns. Additional input columns are never read or modified, regardless of their names.
- Rows with the same id and text are treated as one document, and each receives that document's result.
- Documents are ordered by id, with nulls last. Ties are broken by a hash of the text.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
