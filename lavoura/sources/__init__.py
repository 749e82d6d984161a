"""Reading and writing tables: scans, station files, provider files, statistics
documents and feed scheduling."""
