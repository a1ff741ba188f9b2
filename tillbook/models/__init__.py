"""Machine learning models of customer behaviour."""
