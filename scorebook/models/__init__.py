"""Rating, forecasting and clustering models fitted to the league tables."""

import sys

from pyspark import cloudpickle

# Pickle this package's NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
