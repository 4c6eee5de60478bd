"""Named queries: functions of `(spark, folder)` that run the plans and jobs on stored tables.

The folder layout is described in `cutbook.sources.tables`, and queries treat it as read-only. A
query that runs a job does so as a dry run: it writes to a new folder under `spark.checkpoint.dir`
and returns the job's output from there.
"""
