"""DataFrame-to-DataFrame operators: reconciliation, work tables, registry, refinement."""
