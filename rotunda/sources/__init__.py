"""Read raw tables, landed files and saved pages, and publish results.

The workbook, CSV and HTML decoders are the only Python code that runs on executors. They are pickled
by value with each task, so executors need PyArrow but do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
