"""Structured Streaming forms of the export landing, live hub counts and verdict refresh."""
