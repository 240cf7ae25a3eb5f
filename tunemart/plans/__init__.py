"""Named queries: end-to-end jobs that run on a directory of input data.

Every public function of the subpackages' ``queries`` modules takes ``(spark, data_dir)`` and
returns a DataFrame. Queries write their tables to a new scratch directory under
``spark.checkpoint.dir``. If a query can be expressed in plain SQL, a DuckDB reference statement
is stored next to it as ``<query>.sql``, and the tests compare the two results.
"""
