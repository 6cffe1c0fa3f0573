"""Structured Streaming jobs over export lines and case updates.

Progress lives in a checkpoint folder, so a stopped job resumes where it left
off.  Aggregates run in update mode and every micro-batch's changed rows go to
their own batch folder of a change-log table (rewritten whole if a batch is
replayed), so the current result is the newest row per key.
"""
