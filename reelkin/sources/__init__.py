"""I/O for CSV exports, saved outputs, mutable tables and scratch storage."""
