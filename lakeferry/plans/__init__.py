"""End-to-end jobs that chain operators and modify storage, audits or the catalog."""
