"""Table I/O for the warehouse, stored results and shared scratch space."""
