"""Composed analyses: from tables to the split, the models, the sweeps and the reports."""
