"""Column expressions for text formats, seeded hashes and graph metrics."""
