"""Readers for the raw extracts, the typing step and the table sinks."""
