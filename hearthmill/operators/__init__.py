"""DataFrame-to-DataFrame operators for cleaning, profiling, auditing and searching listings."""
