"""Text preparation for language model training: filtering, deduplication, mixing and formatting.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Unless an
operator documents otherwise, edge cases are handled as follows:

* Null text is treated as empty, and texts of any length are processed without truncation.
* A null ``doc_id`` sorts last. Rows that share an id rank equally but keep their own text, and
  duplicate rows get the same result.
* Other columns pass through unchanged. A column with the same name as an output is overwritten.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
