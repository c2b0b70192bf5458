"""DataFrame-to-DataFrame operators: series helpers, indicators, labels,
datasets, scalers, portfolio accounting, alignment, quality reports, models."""
