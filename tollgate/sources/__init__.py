"""Readers and writers: project tables, CSV and JSON Lines files, exports."""
