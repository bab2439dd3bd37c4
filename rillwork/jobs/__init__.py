"""Job definitions, with one package per domain.

Entry points take locations and parameters; streaming entry points return a `StreamJob`. Queries
take `(spark, data_dir)`, where `data_dir` contains the declared tables, and return a DataFrame.
Queries named `..._stream` replay a table through a streaming job, restart it mid-stream, and
return its stored output. Each package's `sql` module provides equivalent reference queries in
plain DuckDB SQL for independent validation.
"""
