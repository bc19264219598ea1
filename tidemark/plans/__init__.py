"""Jobs composed from the operators, and a catalog that runs them by name."""
