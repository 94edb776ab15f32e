"""End-to-end jobs. Each takes ``(spark, tables_dir)`` (plus optional output
folders) and returns a DataFrame; jobs that write tables return a batch read
of what they wrote."""
