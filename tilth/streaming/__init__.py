"""Incremental versions of the jobs.

Each job reads a landing folder where new files arrive, keeps its progress
(source offsets and operator state) in a checkpoint folder, and writes
results so that a stop and restart neither loses nor repeats a row:

* append-only outputs use the file sink, whose manifest makes each
  micro-batch visible exactly once;
* aggregate outputs go through ``foreachBatch`` into ``<table>/batch_id=N``
  folders written with overwrite, so a replayed micro-batch rewrites the
  same folder; readers take the newest folder (complete output) or the
  newest row per key (update output).
"""
