"""Jobs over a data folder: each takes ``(spark, data_dir)`` and returns its result DataFrame.

Jobs that persist tables write them below a fresh folder inside ``spark.checkpoint.dir``.
DuckDB SQL constants (``*_SQL``) state the same results in DuckDB SQL over the input tables,
registered as views under their table names; the test suite compares the two.
"""
