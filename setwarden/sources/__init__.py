"""Data sources and sinks: input tables, the versioned output store and databases."""
