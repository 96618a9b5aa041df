"""Generic DataFrame operators: spines, runs, gaps, top-1 per key, upsert, checks."""
