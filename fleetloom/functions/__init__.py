"""Column expressions for timestamps, JSON values, frame decoding, distances and line protocol."""
