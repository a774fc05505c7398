"""Jobs composed from the operators: the daily delivery job and the
per-file report job."""
