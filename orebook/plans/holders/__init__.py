"""Holder name variants, record linkage and entity resolution."""
