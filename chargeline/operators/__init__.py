"""DataFrame -> DataFrame operators: cleaning, features, matching, roll-ups,
model, serving and data-quality checks."""
