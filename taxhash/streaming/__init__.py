"""Structured Streaming jobs over index entries arriving as files."""
