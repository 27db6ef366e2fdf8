"""Structured Streaming jobs over the subscriber feed.

Each job reads feed files landing in a folder, with the feed's declared
schema, and records its progress in a checkpoint folder, so a stopped job
restarts where it left off without losing or repeating records.
"""
