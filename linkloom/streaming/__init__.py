"""Structured Streaming jobs for dump parts and change feeds that arrive as files."""
