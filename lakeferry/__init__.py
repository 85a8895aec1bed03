"""Bulk-migrate data lake tables between storage containers: scope, inventory, copy, validate, audit and cut over."""

__version__ = "0.1.0"
