"""DataFrame operators over an entity-by-time panel."""
