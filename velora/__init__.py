"""velora: transaction risk analytics on Apache Spark.

Cleans payment feeds, builds per-user time-window features, applies
behavioural risk rules, trains and applies an MLlib classifier, exports
alerts, evaluates scores exactly and profiles the data. Every operator is
a ``DataFrame -> DataFrame`` function built from Spark SQL expressions, so
Catalyst plans and distributes the work.
"""

__version__ = "0.1.0"
