"""Jobs of the warehouse: the star build, analytics, quality checks,
extract audits, delta merges, approximate reports and the delay model.

Each module holds pure functions from DataFrames to DataFrames and, for
each job, a ``run_*`` function taking a session and the folder of source
tables."""
