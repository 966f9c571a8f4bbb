"""DataFrame -> DataFrame operators for sales analytics, quality, events and reconciliation."""
