"""I/O for input tables, raw extract files, stored results and external services."""
