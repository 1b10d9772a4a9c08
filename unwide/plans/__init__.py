"""Schema plans for decomposing a wide table into normalized tables."""
