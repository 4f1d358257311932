"""Data sources and sinks: input tables, export folders and stores."""
