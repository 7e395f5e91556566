"""Data ingestion: raw zone extracts, order files, incremental loads, backfills and upserts."""
