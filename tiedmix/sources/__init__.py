"""Readers and writers for point tables, text files, model tables and versioned state."""
