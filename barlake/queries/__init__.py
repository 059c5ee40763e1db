"""Predefined jobs and reports, as functions that take a session and a folder of input tables.

Queries that write create a new lake in the session's shared folder and return the data read back
from it. Each module has a companion ``<module>_sql`` with an independent DuckDB SQL reference
implementation over the input tables; the tests compare the two.
"""
