"""Artist graphs and iterative graph algorithms."""
