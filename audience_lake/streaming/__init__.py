"""Structured Streaming jobs: typed and raw Bronze landing, periodic report refresh."""
