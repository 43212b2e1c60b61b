"""Severity model training, tuning, persistence and inference."""
