"""Built-in Spark column expressions: text parsing, geography, vectors, axes."""
