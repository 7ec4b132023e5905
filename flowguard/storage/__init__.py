"""Storage for results and intermediate data: writers, versioned tables and the shared workspace."""
