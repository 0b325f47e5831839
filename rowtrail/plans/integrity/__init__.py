"""Data integrity jobs: keys, constraints, cascading deletes and child counts."""
