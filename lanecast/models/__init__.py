"""Regression models, input preparation and model persistence."""
