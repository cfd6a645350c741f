"""Text corpus preparation for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless
documented otherwise, they all handle edge cases the same way:

* Null text is treated as an empty string, and long text is never truncated.
* Rows with a null ``doc_id`` are dropped because results cannot reference them.
* Extra columns are ignored, regardless of their names. Functions that filter or repeat documents
  pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
