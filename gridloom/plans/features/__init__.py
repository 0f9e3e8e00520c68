"""Model features, scaling and training sets."""
