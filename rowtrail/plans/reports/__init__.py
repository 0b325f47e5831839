"""Reports and approximate statistics on data changes and user activity."""
