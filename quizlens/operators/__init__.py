"""DataFrame operators over interaction logs, feature tables and score tables."""
