"""Fitting, serving and evaluating recommendation models."""
