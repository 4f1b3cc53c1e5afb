"""Streaming versions of the flatten, the session attributes, the anchor
credit and the daily click counts.

Every query reads the export as a file stream (up to
``files_per_trigger`` new files at a time), keeps
its progress in a checkpoint folder and writes idempotently, so a restart
neither loses nor repeats rows. Each streaming job's final content equals
the batch job over the same export rows.
"""
