"""Batch jobs. Each takes a SparkSession and a source, as described in `rackledger.sources.tables`.

Each module has a matching `<module>_sql` with a DuckDB SQL reference implementation that the tests compare against.
"""
