"""Serving layer for the API and analyst tools: pagination, lookups, caching and ad hoc SQL."""
