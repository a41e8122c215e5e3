"""Operators that turn raw text into training data for language models.

The input is either a documents table with the columns `doc_id` (an integer), `text`, `lang`, `source`
and `n_chars`, or an embeddings table (see `vectors`). All operators handle edge cases the same way:

- Null text is treated as an empty string, and empty input produces empty output.
- `doc_id` may be null or non-unique. Each row is treated as a separate document.
- Other columns are never read. When an operator passes its input through, output columns
  overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
