"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory for its checkpoint and tables, and
returns the running query. Restarting with the same directory resumes from the checkpoint. Outputs
are written as numbered versions, so a replayed micro-batch is neither lost nor double-counted.
"""
