"""DataFrame -> DataFrame building blocks of the denial pipeline."""
