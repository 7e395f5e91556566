"""Health monitoring for the serving API, based on its request log and scraped counters."""
