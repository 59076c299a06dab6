"""Data operators: compaction, lookups, lateness, baskets, routing and upserts."""
