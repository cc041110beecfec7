"""Prepare language model training data from a corpus of raw documents.

All operators follow the same conventions. Null text is treated as an empty string, and text is
never truncated. Empty input produces an empty DataFrame. Unused columns pass through regardless of
their names, except that an output column overwrites an input column of the same name. Results are
independent of partitioning, and intermediate tables are materialized in the shared directory so
that no job depends on a single executor.
"""
