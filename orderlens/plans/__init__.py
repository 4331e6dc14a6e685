"""Query plans: the sales fact and the reports built on it."""
