"""Panel operators: reshaping, gap handling, audits, windows, correlation,
decomposition, features, forecasts and scores."""
