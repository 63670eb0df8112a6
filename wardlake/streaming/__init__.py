"""Structured Streaming jobs over landing folders of raw files.

Each job reads a folder as a file stream with a declared schema, keeps its
progress and operator state in a checkpoint location, and writes results so
that replaying a micro-batch after a stop is harmless: the staged-encounter
stream uses the exactly-once Parquet file sink, and aggregate streams write
each micro-batch's changed rows to a folder named by its batch id (a replay
rewrites the same folder), which ``resolve_changelog`` folds into the current
table.
"""
