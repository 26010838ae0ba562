"""Jobs that read input, apply operators and write files or tables."""
