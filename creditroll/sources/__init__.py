"""Readers and writers: XML dumps, packed CSV, credit reports, title directories and persisted tables."""
