"""Table sources, catalogs and sinks."""
