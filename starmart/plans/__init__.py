"""Layers of the warehouse: staging, history, dimensions, facts, reports, checks and runs."""
