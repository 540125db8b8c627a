"""Named queries that expose each analysis as a function over a folder of Parquet tables.

Each query takes ``(spark, folder)`` and returns a DataFrame. Queries that write output also accept
a ``workspace`` folder. Pass the same workspace to rerun or resume; the default is a scratch folder
that lasts for the lifetime of the application. ``sql`` contains reference SQL implementations of
most queries, which the tests use to validate the results.
"""
