"""Models fitted with Spark ML on the collected prices and news."""
