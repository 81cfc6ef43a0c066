"""Generic DataFrame operators: lookups, quarantine, deduplication, keys, checks, spines."""
