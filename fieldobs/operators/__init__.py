"""Table-level operators composed from column expressions."""
