"""Jobs. Each public job takes ``(spark, tables_dir)`` -- a folder of Parquet tables --
and returns a DataFrame; jobs that store results write them under a fresh run
folder in the shared root (see :mod:`statline.session`)."""
