"""Shared storage: file system utilities, scratch tables and versioned tables."""
