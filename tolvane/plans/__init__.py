"""Jobs of ``(spark, root)``: load the tables of a data folder, run operators, write results.

``root`` holds one ``<table>.parquet`` per table. Jobs that persist write
under the session's shared work folder (``spark.checkpoint.dir``), in a
subfolder named after the job and its input, so reruns are idempotent and
outputs of different inputs never mix.
"""
