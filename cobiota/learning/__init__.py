"""Machine learning models for samples and links. All are deterministic given the same input tables."""
