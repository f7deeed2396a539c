"""Movie ratings: loading, exploration, splits, effect models and model maintenance."""
