"""End-to-end jobs that write their tables, keep restartable state under
``spark.checkpoint.dir`` and resume after a stop."""
