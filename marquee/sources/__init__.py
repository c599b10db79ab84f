"""Data sources and sinks: input files, landing folders and stored tables."""
