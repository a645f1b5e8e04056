"""Batch jobs that read from input paths, validate data, report metrics and write output."""
