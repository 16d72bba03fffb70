"""Array routines that Spark tasks apply to bounded batches of rows."""
