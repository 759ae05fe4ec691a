"""Built-in jobs, grouped by domain.

Every job is a function of `(spark, input_dir)` that returns a DataFrame and takes its thresholds
as keyword arguments. Jobs that write output also take `output_dir` (default: a scratch
directory), and streaming jobs take a `feed` (default: a replay of the stored logs).
"""
