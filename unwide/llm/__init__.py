"""Operators that turn raw text into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

* They read only the columns named in their arguments and define their own output columns, so other
  input columns never cause name collisions.
* Null text is treated as an empty string. Rows with a null id can't be referenced and are dropped.
* Empty input produces an empty result with the usual schema.
* Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns
  that executor's tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
