"""Co-occurrence mining: related artists, frequent artist sets and similar listeners."""
