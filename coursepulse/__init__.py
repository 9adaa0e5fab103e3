"""coursepulse: learning-analytics jobs on Spark.

Builds one clean row per student enrolment from raw enrolment, registration,
assessment and click-log tables, profiles and validates the sources, computes
chart-ready statistics, trains and scores MLlib models and writes predictions,
metric reports and summaries. Every step is a DataFrame transformation, so the
work is planned by Catalyst and spread over the cluster.
"""

import sys


def _ship_with_tasks(module) -> None:
    """Send this package's code with the functions Spark runs in Python workers.

    Pandas functions defined here (silhouette blocks, workbook parsing, exact
    rounding) are then pickled by value, so executors need not have the package
    installed; where it is installed, nothing changes.
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(module)
    except (ImportError, AttributeError, ValueError):
        pass


_ship_with_tasks(sys.modules[__name__])

__all__ = ["schemas", "session"]
