"""Column expressions for text, fixed-length vectors, strict JSON parsing and UTC date arithmetic."""
