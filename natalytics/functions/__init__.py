"""Column expressions for date and time arithmetic, parsing numbers from free text, labeling and aggregation."""
