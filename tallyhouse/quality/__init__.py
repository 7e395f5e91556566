"""Data quality: declarative checks, quality gates, profiling and audits."""
