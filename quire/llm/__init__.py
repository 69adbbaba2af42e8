"""Preparation of text corpora for language-model training, as Spark jobs.

Functions of this package that run inside Python workers travel with the job, so
executors need pyarrow and numpy but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
