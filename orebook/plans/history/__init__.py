"""Release history: changes between the full snapshots published by each state."""
