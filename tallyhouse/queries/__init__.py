"""Predefined queries over a snapshot: a folder with one ``<table>.parquet`` per table.

Each query is a function of ``(spark, folder)`` that runs a report or a job as of the snapshot's
date and returns the result. Jobs run against an isolated warehouse in scratch space, so the
snapshot is never modified. Each module has a companion ``<module>_sql`` with an independent
DuckDB SQL reference implementation for cross-checking results.
"""
