"""Batch jobs that modify a warehouse: load, refresh, merge and compaction.

Every job is safe to rerun after an interruption at any point.
"""
