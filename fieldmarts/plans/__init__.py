"""The batch jobs, by subject.

Each module first defines transformations from DataFrames to a DataFrame, and then the jobs that
connect them to storage. A job takes a session and a source, and one that stores something also
takes a `target` root. Each package's `sql` module states the same results in plain DuckDB SQL.
"""
