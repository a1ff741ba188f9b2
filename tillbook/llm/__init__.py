"""Prepares a text corpus for training language models: filter, deduplicate, score and tokenise.

All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Operators that annotate rows preserve all input rows and columns, including duplicate rows.
  Added columns overwrite existing columns of the same name.
- Operators that produce a new table read only the specified columns.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
