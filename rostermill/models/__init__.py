"""Statistical models fitted from aggregates, so training scans the data only once."""
