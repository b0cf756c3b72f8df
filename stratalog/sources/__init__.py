"""Table and feed readers, and storage for results."""
