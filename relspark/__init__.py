"""relspark: DataFrame-in, DataFrame-out operators for relational lab work on Spark.

Subpackages:

- ``sources``: reading and writing tables, file-system helpers.
- ``functions``: Column builders (text, time, label paths, networks, keys).
- ``operators``: reusable distributed operators (global ordering, graph walks,
  interval and grid joins, trigram and full-text search, merges, audits).
- ``plans``: the named jobs over the lab tables, each ``(spark, base, **params)``.
- ``streaming``: Structured Streaming jobs over change logs and request streams.
"""

__version__ = "0.1.0"
