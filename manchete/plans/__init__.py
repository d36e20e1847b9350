"""Named jobs: each takes ``(spark, folder)``, reads the tables stored there and
returns the job's result as a DataFrame."""
