"""Predefined jobs over a recorded feed, each a function of ``(spark, data_dir)``.

Jobs that write data use a new lake under ``spark.checkpoint.dir`` and return rows
read back from it. Each module has a ``<module>_sql`` counterpart with equivalent DuckDB SQL;
the tests compare their results.
"""
