"""Shared query plan utilities: lineage truncation, size checks, skew handling and ordered scans."""
