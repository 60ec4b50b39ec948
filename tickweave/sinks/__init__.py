"""Writers for topic messages, JSON archives and the bar document store."""
