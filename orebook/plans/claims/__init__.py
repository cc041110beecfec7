"""Clean raw claim records, aggregate them by process, and audit both steps."""
