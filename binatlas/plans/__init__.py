"""Predefined queries over a directory of loaded tables: `query(spark, data_dir) -> DataFrame`.

Each module has a companion `*_sql` module with equivalent queries in plain DuckDB SQL. The tests
compare their results.
"""
