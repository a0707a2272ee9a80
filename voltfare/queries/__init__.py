"""Built-in queries that use the default settings, grouped by topic.

Each query takes a SparkSession and the input table folder, and returns a DataFrame. Queries that write
tables use a new folder under ``spark.checkpoint.dir``; the functions in ``voltfare.plans`` and
``voltfare.streaming`` take the output location and the settings as arguments.

A ``.sql`` file next to a query provides a reference implementation in DuckDB SQL; see ``definitions``.
"""
