"""Test data builders, assertion helpers and naive reference implementations of the jobs."""
