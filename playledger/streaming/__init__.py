"""Structured Streaming jobs over landed pages and the live feed of plays."""
