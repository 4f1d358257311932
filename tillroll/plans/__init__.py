"""Batch jobs that combine operators with stores and are safe to rerun after a failure."""
