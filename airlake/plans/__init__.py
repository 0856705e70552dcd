"""End-to-end jobs: each reads the stored tables from a data folder and
returns the result DataFrame. Where SQL can state a job's result, that
statement sits beside the job as a constant named ``<JOB>_SQL`` (DuckDB
dialect, over views named after the tables), and the tests compare the two."""
