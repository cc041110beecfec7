"""Validate, load, diff and merge the published tables."""
