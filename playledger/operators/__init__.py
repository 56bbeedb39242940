"""Reusable DataFrame operators for loads, audits and analyses."""
