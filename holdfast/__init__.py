"""Holdfast: churn analytics on Spark, from raw subscriber exports to monitored models.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations,
``models`` the two classifiers and ``sources`` the readers and writers. The runnable jobs
are in ``plans`` (batch) and ``streaming``.
"""

__version__ = "0.1.0"
