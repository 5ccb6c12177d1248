"""Structured Streaming versions of the ingest and upkeep jobs.

Every job reads delivered lines with a declared schema from a file source,
keeps its progress and state in a checkpoint under the shared state folder,
and writes each micro-batch's result to a fresh attempt folder keyed by the
batch id; readers take one finished attempt per batch, so a restart neither
loses nor repeats a line.
"""
