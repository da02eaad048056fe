"""Per-release loads and the analytical queries over the loaded tables."""
