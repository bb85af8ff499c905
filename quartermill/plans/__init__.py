"""Job definitions.

A job is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take a
``destination``, which defaults to a new scratch folder. The SQL file next to each job defines its expected result.
"""
