"""Text corpus preparation for language-model training.

The rest of the library does not depend on this package. Unlike the rest, several operators here
run NumPy inside tasks, so executors need NumPy, PyArrow, xxhash, zstandard and tokenizers.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the library itself need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
