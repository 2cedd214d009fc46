"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a `text` column. All operators handle edge
cases the same way:

- Null text is treated as empty, and long text is never truncated.
- Rows with a null `doc_id` are dropped, because they can't be identified in the output.
- Rows are deduplicated by `doc_id`, keeping the row whose text sorts last.
- Ties between documents are broken by the smallest `doc_id`.
- Extra columns are ignored regardless of their names, unless an operator documents otherwise.
- An empty corpus produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
