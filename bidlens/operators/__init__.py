"""DataFrame -> DataFrame building blocks of the auction workload."""
