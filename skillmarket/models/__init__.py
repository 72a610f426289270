"""Machine learning models. Model output is always kept separate from source data."""
