"""Reports on the store's coverage and how changes in the set of monitored outlets affect it."""
