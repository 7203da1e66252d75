"""Table schemas, landing directory readers and store tables."""
