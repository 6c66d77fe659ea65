"""Data sources and sinks: files, databases, topics and tables."""
