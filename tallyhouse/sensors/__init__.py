"""Batch jobs for stored sensor readings: reports, downsampling, retention and replay."""
