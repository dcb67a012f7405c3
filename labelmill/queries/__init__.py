"""Predefined jobs and reports over the procurement tables.

Each query takes ``(spark, data_dir)``, where ``data_dir`` contains the tables as ``NAME.parquet``, and returns a
DataFrame. Delivery jobs are simulated: they write to scratch space, use the model and API stubs from
``labelmill.rehearsal``, and return the delivered rows.

If a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant holds the DuckDB equivalent. The tests
compare the two results.
"""
