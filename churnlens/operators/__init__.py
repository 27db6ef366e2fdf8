"""DataFrame-to-DataFrame operators of the retention analysis."""
