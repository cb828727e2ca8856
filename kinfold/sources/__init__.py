"""Data sources and sinks: input tables, CSV imports, warehouse tables and scratch storage."""
