"""Batch jobs that write tables and reports, and the restartable pipelines that chain them."""
