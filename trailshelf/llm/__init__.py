"""Text corpus preparation for language model training: filtering, deduplication and packing.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. See ``README.md``
in this directory for an overview. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code by value with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
