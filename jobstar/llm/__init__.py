"""Operators that prepare text and vectors for training language models.

Each module holds one operator that takes and returns DataFrames;
``queries`` binds them to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with the job, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
