"""Migration steps implemented as DataFrame operations."""
