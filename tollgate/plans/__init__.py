"""Jobs built from the operators: the declared dataflow runner, ingestion
jobs, quality reports, rule profiles, file housekeeping, policy state,
approximate statistics and delivery to each sink format.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
``<table>.parquet`` per input table, and returns a DataFrame.
"""
