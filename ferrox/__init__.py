"""ferrox: feature preparation, model scoring, topic routing and text counts on Spark.

The package is a set of ``DataFrame -> DataFrame`` operators shared by batch and
streaming jobs, plus job functions in :mod:`ferrox.plans` that bind them to tables.

* :mod:`ferrox.sources` reads CSV and text files and keeps message topics as tables.
* :mod:`ferrox.functions` holds column expressions for payload text and tokens.
* :mod:`ferrox.operators` scores, routes, validates, aggregates and fits models.
* :mod:`ferrox.streaming` runs the same operators as Structured Streaming queries.
* :mod:`ferrox.plans` wires the operators into named jobs over a folder of tables.
"""

__version__ = "0.1.0"
