"""marketmill: turn captured finance web pages into market data tables with Spark.

The package is a set of plain functions over DataFrames:

* ``sources``   – typed scans of the stored tables and of captured pages, and the sinks.
* ``functions`` – Column-expression building blocks (number, date and text rules) and the
  small executor-side HTML element finder.
* ``operators`` – DataFrame-in, DataFrame-out jobs: extraction, normalisation, validation,
  views, run-log folding and price series.
* ``plans``     – the named jobs over a table root, composed from the operators.
* ``streaming`` – the incremental (Structured Streaming) forms of the ingest and run-log jobs.
"""

__version__ = "0.1.0"
