"""Statistical models of users and their daily metrics."""
