"""Named queries over a directory of input tables.

Each takes `(spark, data_dir)`, where `data_dir` contains `<table>.parquet` for the tables described in
`fleetloom.sources.tables`, and returns a DataFrame. Queries that write data use a new directory under
`spark.checkpoint.dir`; call the jobs directly to choose the output location.
"""
