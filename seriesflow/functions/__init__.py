"""Column expressions: time parsing, calendar features, transforms, JSON payloads."""
