"""Reports and statistics computed from the stored bars."""
