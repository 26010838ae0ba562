"""Readers for log folders, dimension files and the warehouse tables."""
