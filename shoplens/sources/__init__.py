"""Table sources and sinks for the retail schema."""
