"""Reading landed tables and payloads; writing versioned tables, archives and records."""
