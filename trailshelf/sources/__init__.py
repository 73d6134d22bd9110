"""Readers and writers for exports, models, dictionaries, results and stored tables."""
