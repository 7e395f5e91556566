"""Scheduled pipelines that load source tables into the warehouse for a given run date."""
