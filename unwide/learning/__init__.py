"""Machine learning models for decisions that count-based checks alone cannot resolve."""
