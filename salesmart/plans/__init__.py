"""Jobs of the warehouse: loads, refinement, the star schema, audits and reports.

Each job has a DataFrame-level function (inputs in, result out) and a
``*_job(spark, tables_dir)`` entry point that reads the input tables from a
folder and, where the job writes, uses a fresh run folder below the session's
checkpoint folder.
"""
