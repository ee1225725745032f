"""Predefined batch jobs that read from a data directory.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write also take
``output_dir``, the root of a ``Store``, which defaults to a new directory under the shared
checkpoint directory. Each module has a companion ``<module>_sql`` with DuckDB reference queries
that the tests compare its results against.
"""
