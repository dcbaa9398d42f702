"""The jobs of a bank's trade warehouse, written with the library.

Every job is a function of a session and the folder that holds the warehouse's Parquet tables. It
never changes those tables: its targets are its own, in a fresh ``Sandbox``. It returns what it
wrote, read back from storage, or its report.

Beside each module of jobs, a ``*_sql`` module states their results in DuckDB SQL for the tests.
"""
