"""Named queries over a :class:`tacitrec.sources.dataset.Dataset` directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that publish tables write to
a new scratch directory; call the job directly to choose the output location. Streaming queries and
a few others also accept an ``output`` directory, from which a later run resumes.

A companion ``<module>_sql`` module holds DuckDB SQL reference implementations of a module's
deterministic queries. The tests compare the results of the two.
"""
