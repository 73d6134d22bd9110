"""Persisted tables that are updated incrementally from scheduled batch loads or a stream."""
