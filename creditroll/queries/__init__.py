"""Predefined queries over a directory of input tables (see :mod:`creditroll.sources.tables`).

Every public function takes a SparkSession and that directory and returns a DataFrame. Queries that run a job
write its output to the shared checkpoint directory, where it is deleted when the application exits. To keep the
output, call the job in :mod:`creditroll.jobs` or :mod:`creditroll.streaming` with your own paths.
"""
