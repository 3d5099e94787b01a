"""Readers for external sources: input tables, drop folders, sheet exports and exchange rates."""
