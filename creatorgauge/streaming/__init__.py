"""Structured Streaming jobs that keep tables up to date as snapshot files arrive.

Each job processes the files that have arrived since its last run, then stops and returns its table.
When rerun with the same `output`, it resumes from its checkpoint, so a scheduler can start it after
every load. No job uses a watermark: late rows are valid data and must be included.
Column types may differ between files, even within one micro-batch; see `runner`.
"""
