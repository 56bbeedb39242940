"""Approximate aggregations based on compact, mergeable sketches."""
