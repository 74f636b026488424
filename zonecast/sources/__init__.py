"""I/O for input tables, delivered files, published datasets and scratch storage."""
