"""Named queries that run each job and analysis against a folder of the platform's tables.

Each query takes a SparkSession and the folder path and returns a DataFrame. Job output is written
to a new path in the shared scratch folder, so queries never modify existing data and are safe to
rerun. The ``sql`` folder holds SQL reference implementations of most queries, used by the tests.
"""
