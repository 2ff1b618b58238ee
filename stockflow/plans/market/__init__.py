"""Price and volume analytics for the dashboard."""
