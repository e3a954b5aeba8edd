"""Query plans: one module per subject, each a DataFrame-to-DataFrame function."""
