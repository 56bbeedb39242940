"""Exact reports on listening habits, computed from the star schema."""
