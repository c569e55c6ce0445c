"""Row-level column expressions. They require no shuffle and also work on streaming DataFrames."""
