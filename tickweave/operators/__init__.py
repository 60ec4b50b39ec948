"""DataFrame-to-DataFrame operators: extraction, typing, validation, series, features, analysis."""
