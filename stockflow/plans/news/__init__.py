"""News analytics: sentiment, price reactions and ticker co-mentions."""
