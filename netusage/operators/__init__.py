"""DataFrame-to-DataFrame operators over the landing tables."""
