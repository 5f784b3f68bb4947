"""Soccer match analytics on Spark: build pre-match features and scored forecasts from feeds."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few Python functions that run on executors are serialized with the task.
# Executors need numpy, pandas and pyarrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
