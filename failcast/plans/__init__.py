"""Jobs that compose operators over the input tables."""
