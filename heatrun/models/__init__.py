"""Model fitting. Spark aggregates the samples into summary statistics, and only those are used to solve locally."""
