"""Models fitted on the sales history and the product master. All are deterministic, so results are reproducible."""
