"""DataFrame -> DataFrame transforms, one module per domain."""
