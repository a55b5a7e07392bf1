"""Jobs: runs that read the store, compute with the operators and publish tables."""
