"""DataFrame -> DataFrame building blocks; no side effects."""
