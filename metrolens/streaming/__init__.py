"""Structured Streaming jobs. Each takes input, output and checkpoint locations and resumes after a restart."""
