"""Read-only extracts from the exported tables."""
