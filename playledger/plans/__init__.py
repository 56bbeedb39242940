"""Jobs that write to the star schema: loads, catch-up, repairs and dimension maintenance."""
