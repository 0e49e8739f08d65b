"""Named queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that write output also accept a target. By default they write to scratch space, which
lasts until the application ends.

Most modules have a ``*_sql`` counterpart with reference implementations in plain DuckDB SQL that
are not designed to scale. The tests compare their results.
"""
