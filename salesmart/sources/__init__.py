"""Raw table scans with declared schemas, and publishing of results."""
