"""DataFrame-to-DataFrame operators: validation, activity counts, features,
audits, evaluation and model fitting."""
