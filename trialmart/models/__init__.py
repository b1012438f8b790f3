"""MLlib models trained on the six tables. Each job writes its results to a store."""
