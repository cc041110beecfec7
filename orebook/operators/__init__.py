"""Schema-agnostic DataFrame operators with no mining-specific logic."""
