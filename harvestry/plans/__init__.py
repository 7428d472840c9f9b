"""Query plans: one function per query, each taking (spark, base_dir) and returning a DataFrame.

`base_dir` is a folder holding the captured tables as `<name>.parquet`.
"""
