"""Storage utilities: paths, scratch space and tables with atomic commits."""
