"""Text corpus preparation for language model training: filtering, deduplication, mixing and export.

Each module implements one operator and controls how Spark distributes its work. ``kernels`` contains
the array computations that run inside tasks, and ``jobs`` applies the operators to tables in a data directory.

Document operators accept any DataFrame with ``doc_id`` and ``text``. Unless documented otherwise,
they handle edge cases as follows:

* Null text is treated as empty, and long text is never truncated.
* A null ``doc_id`` sorts last.
* Every input row produces an output row, including duplicates, and empty input produces empty output.
* Other columns pass through, but an output column overwrites an input column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
