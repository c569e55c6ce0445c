"""Readers and writers for input tables, downloaded files, stage tables and JSON reports."""
