"""Point-in-time recovery jobs."""
