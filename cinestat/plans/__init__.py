"""Multi-step jobs over a folder of input tables."""
