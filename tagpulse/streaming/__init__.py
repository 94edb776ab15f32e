"""Structured Streaming jobs over the photo topic and the landed search answers.

Every job reads its source from the earliest offsets, keeps a checkpoint, and
writes through a sink that survives restarts without lost or repeated output:
Spark's file sink (its commit log lists the files of committed batches), or
``foreachBatch`` writing one folder per batch id, so a replayed batch rewrites
the same folder with the same rows.
"""
