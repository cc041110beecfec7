"""Dashboard metrics computed from the published `processos` and `fases` tables.

The reports do not assume that table constraints hold: keys may be duplicated, null or orphaned.
`fases` is deduplicated before every join to prevent many-to-many fan-out.
"""
