"""The warehouse: enriched orders, revenue tables, star schemas, marts and customer history."""
