"""Schema inference and typed tables for the schemaless live feed."""
