"""shelfspark: batch and streaming jobs for an online book shop, built on Spark.

The package reads the shop's raw tables (catalog, customers, sales, restock
orders, carts, stock movements and the HTTP request log) and turns the shop's
business rules into DataFrame jobs: catalog search, sales reports, integrity
checks, stock ledgers with automatic reorders, cart replay, checkout, customer
registration and access auditing.

Layout:
    sources/    reading, parsing and writing tables
    functions/  column-expression helpers (patterns, validators, JSON rules)
    operators/  the jobs themselves, as functions of DataFrames
    plans/      runnable jobs of (spark, root) that wire tables to operators
    streaming/  Structured Streaming twins of the stateful jobs
"""

import sys

from pyspark import cloudpickle

__all__ = ["__version__"]
__version__ = "0.1.0"

# Python functions that run inside tasks (the few pandas folds) are shipped with
# the task by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
