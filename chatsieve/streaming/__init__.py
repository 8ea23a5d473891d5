"""Structured Streaming stages of the live message chain and their sinks."""
