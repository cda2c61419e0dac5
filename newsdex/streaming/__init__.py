"""Structured Streaming versions of the ingest and index jobs.

Every job reads feed files with a declared schema through the file stream source, keeps
its progress in a checkpoint folder, and processes micro-batches with ``foreachBatch``.
Outputs are written per epoch (``epoch=<id>`` folders, overwritten when an epoch is
replayed), so a restart from the checkpoint neither loses nor duplicates rows. Jobs
with state keep it as an epoch-versioned table: epoch ``e`` is always rebuilt from the
last state committed before ``e``.
"""
