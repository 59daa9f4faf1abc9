"""Domain-agnostic DataFrame operators for keyed, timestamped events."""
