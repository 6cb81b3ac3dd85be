"""Text corpus preparation for language model training: filtering, deduplication, tokenization and archiving.

Operators take a DataFrame with a ``text`` column, plus an integer ``doc_id`` when documents are compared or ordered.
Null text is treated as empty. Output columns overwrite existing columns with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
