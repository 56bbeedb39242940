"""Shared column expressions for timestamp handling, item field extraction and validation."""
