"""faretrack: trip-fare analytics on Spark.

Batch and streaming jobs that clean a ride-history export, learn pickup zones
and fare rules, train a boosted-tree fare model, ingest live ride messages with
validation, quarantine and alerts, and serve dashboard reports. Every job is a
DataFrame plan; only model parameters ever reach the Spark driver.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Let tasks run package code without installing the package on executors.

    Python functions sent to tasks (Pandas UDF bodies, stream state handlers)
    are serialised together with the package code they use.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
