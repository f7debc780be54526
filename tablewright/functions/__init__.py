"""Column expressions for seeded random draws, value generation, text serialization, JSON access and path handling."""
