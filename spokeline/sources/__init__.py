"""Sources: stored tables, directory trees, the landing zone, ZIP archives and CSV files."""
