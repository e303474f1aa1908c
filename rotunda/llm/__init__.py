"""LLM training data preparation: filtering, deduplication, audits, mixing, tokenization and search.

Nothing else in the library depends on this package. Its operators take a DataFrame of documents
with ``doc_id`` and ``text`` columns, and follow these conventions:

- Null text is treated as empty, and invalid UTF-8 bytes as U+FFFD.
- Where order matters, a null ``doc_id`` sorts last, and a hash of the text breaks ties.
- Other columns pass through, but are overwritten if an output column has the same name.

Executor-side Python code is pickled by value and shipped with the tasks, so executors need NumPy,
PyArrow, ``tokenizers``, ``xxhash`` and ``zstandard`` installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
