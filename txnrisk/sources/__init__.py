"""Readers and writers: CSV files, JSON events, the message topic, folder tables and databases."""
