"""Persistent storage for the raw zone, feature versions, serving tables and their metadata."""
