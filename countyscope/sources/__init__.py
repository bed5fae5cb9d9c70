"""Readers of landed extracts and files, versioned tables and report sinks."""
