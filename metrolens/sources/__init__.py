"""Readers and writers for topics, CSV files, versioned tables and scratch storage."""
