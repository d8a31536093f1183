"""Built-in queries. Each takes a session and a data directory, calls the library, and returns a DataFrame.

Queries that publish tables also take an `output_dir`, by default a new path in the shared checkpoint directory.
Each `*_sql` module is an independent reference implementation in DuckDB SQL, and the tests compare the results.
"""
