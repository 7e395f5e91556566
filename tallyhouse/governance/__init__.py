"""Data governance: dataset catalog, lineage and PII handling."""
