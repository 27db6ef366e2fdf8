"""Readers and writers: the subscriber tables, CSV exports and stored tables."""
