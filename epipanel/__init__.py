"""Country-by-day epidemic analytics on Apache Spark.

The library joins daily case and test counts with population, economy, health, religion and
weather tables into one wide panel, keeps it up to date, and builds reports and models from it.
"""

import sys

from pyspark import cloudpickle

# Pickle the few functions that run in Python workers by value, so executors need numpy and
# pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
