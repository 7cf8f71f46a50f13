"""Baselines and models trained on historical fleet data."""
