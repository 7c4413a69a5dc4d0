"""Training-corpus operators: quality rules, deduplication, decontamination, mixing, scoring, formatting."""
