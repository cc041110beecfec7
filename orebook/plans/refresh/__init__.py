"""Scheduled incremental refresh: load the changed states and republish the register."""
