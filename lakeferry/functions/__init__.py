"""Column expressions for locations, naming, SQL statements, failure rules and fingerprints."""
