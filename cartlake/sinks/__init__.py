"""Output sinks: versioned file tables, database tables and the shared scratch directory."""
