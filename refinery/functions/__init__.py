"""Column-level helpers: whitespace handling, landing file names, seeded hashes."""
