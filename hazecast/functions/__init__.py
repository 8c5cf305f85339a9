"""Column expressions: time arithmetic, number parsing, AQI rules and naming conventions."""
