"""Text corpus preparation for language model training: extraction, filtering, deduplication and tokenisation.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
