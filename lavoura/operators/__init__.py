"""Transformations: weather rollups, indicators, correlations, features, cleaning,
filters, geocoding and models."""
