"""Jobs: read the portfolio tables and compose operators into one answer.

Every job has the signature ``run_<name>(spark, tables_dir) -> DataFrame``. Where a
job's result can be stated in SQL, the module carries that SQL as a constant
named after the job (``<NAME>_SQL``), written for DuckDB over the same tables.
"""
