"""Listing analytics on Spark: fetched pages to typed listings, cleaning,
profiling, hypothesis tests, price regressions and bulk valuation."""

import sys

from pyspark import cloudpickle

# Python tasks (HTML pages, t quantiles, streaming state) carry this
# package's code with them, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
