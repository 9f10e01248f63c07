"""Text corpus preparation for language model training: filtering, deduplication, search, mixing and tokenisation.

Nothing else in ``tillroll`` depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that tasks run by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
