"""Reading raw tables with declared schemas, and writing warehouse tables."""
