"""Column expressions: decoders, validity rules and sequence arithmetic."""
