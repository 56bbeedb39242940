"""Read-only data quality checks on the inputs, the star schema and the API polling that feeds it."""
