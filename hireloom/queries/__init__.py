"""Job entry points that take a Spark session and an input table directory and return a DataFrame.

Model and site responses are replayed from their logs, and output is written to a new directory
under `spark.checkpoint.dir`. To set the output directory or use a live model, call the job in
`hireloom.plans` or `hireloom.streaming` directly.
"""

# Number of batches an input table is split into when it is merged into a stored table.
NUM_LOADS = 3
