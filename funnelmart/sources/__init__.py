"""Read raw tables and drop folder files, and publish results atomically."""
