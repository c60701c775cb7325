"""Data marts for the warehouse's subject areas.

Each module declares its tables, builds their rows with plain DataFrame transformations, and loads them
in jobs. A job is called as `job(spark, source_dir, settings)` and returns its target table. The
`.sql` file named after a job computes the same result in DuckDB SQL, as an independent check.
"""
