"""Layered (bronze → silver → gold) refinement of landing data on Spark.

Two flows share the package:

* the tabular flow turns rows of delivered ``dataset<t>.csv`` files into cleaned,
  encoded, regression-ready tables and fits one least-squares model per dataset;
* the document flow turns a folder of paper files into page rows, overlapping
  word chunks and unit-length embeddings, and retrieves the chunks closest to a
  question.

Everything is a DataFrame → DataFrame function that runs on the executors.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys


def _ship_by_value() -> None:
    """Serialize this package's functions by value in Python tasks.

    Executors then run ``mapInPandas`` and Pandas UDF code from this package
    without having it installed; an installed copy works the same way.
    """
    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(_sys.modules[__name__])


_ship_by_value()
