"""Data sources and sinks: logs, capture files, tables and the entity service."""
