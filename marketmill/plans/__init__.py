"""Named jobs over a table root: each takes ``(spark, root)`` plus optional parameters.

``root`` is a folder holding the stored tables as ``<name>.parquet``. The jobs read
only what they need with declared schemas and return lazy DataFrames.
"""
