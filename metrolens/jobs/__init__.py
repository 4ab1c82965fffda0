"""Batch jobs that maintain tables and write reports. All are safe to rerun after a failure."""
