"""The bank model: snapshots, dimensions, facts, marts and whole-warehouse jobs."""
