"""Customer analytics for a bookkeeping app: from JSON-in-CSV exports to warehouse tables."""

__version__ = "0.1.0"
