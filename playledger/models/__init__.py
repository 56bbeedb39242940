"""Models trained on play history and evaluated on held-out plays."""
