"""kassa: DataFrame operators and jobs for a multi-currency retail bank and its HR side.

Every job is a plain function that takes a SparkSession and the folder holding the
tables, builds its plan with the DataFrame API and returns a DataFrame. Jobs that
change or lay out data write to fresh locations under the session's checkpoint
directory and answer from what they wrote.

The few functions that run in Python workers (Arrow-batched pandas UDFs and
``mapInPandas`` folds) are shipped by value, so executors need only PySpark,
pandas and pyarrow, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
