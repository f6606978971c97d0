"""Batch jobs, grouped by subject area. Each package lists its jobs in `__all__`.

Every job takes a SparkSession and a data directory and returns a DataFrame. For reports, the
directory can be an export or a store. Jobs that write also take `store_dir`; if it is omitted, they
create a new store under `spark.checkpoint.dir`. Where a package has a `sql` directory, each file in
it is a reference query (in DuckDB SQL) that the tests compare a job's output against.
"""
