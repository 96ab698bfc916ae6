"""Data sources and sinks: data lake directories, catalog tables and relational databases."""
