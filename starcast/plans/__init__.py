"""Predefined queries. Each takes a SparkSession and a dataset folder and returns a DataFrame.

Queries write only to scratch storage; the jobs they call accept persistent paths. Each module has
a companion `<module>_sql.py` with equivalent DuckDB SQL that the tests use as a reference.
"""
