"""churnwise: churn-retention analytics for retail banking on Apache Spark.

Subpackages: ``sources`` (schemas, table access, versioned snapshots),
``functions`` (shared column expressions), ``operators`` (DataFrame-to-
DataFrame logic), ``plans`` (runnable jobs) and ``streaming`` (Structured
Streaming jobs).  ``python -m churnwise --list`` lists the runnable jobs.
"""

__version__ = "0.1.0"
