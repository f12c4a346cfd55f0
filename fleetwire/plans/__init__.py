"""Complete jobs over the standard tables.

Each public function takes ``(spark, tables_dir)``, reads the Parquet tables
under ``tables_dir`` and returns the job's result as a DataFrame.
"""
