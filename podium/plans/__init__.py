"""Racing jobs built from the generic operators: features, checks, runs and reports."""
