"""Streaming and incremental jobs over landed student files."""
