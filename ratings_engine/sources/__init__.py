"""Readers for the rating tables and the raw ``::`` text files."""

from ratings_engine.sources.tables import read_table, read_tables
