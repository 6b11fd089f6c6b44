"""Storage layer: scratch space for intermediate results and tables with atomic commits."""
