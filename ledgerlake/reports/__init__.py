"""Metrics for the dashboard panels, computed only from Gold tables."""
