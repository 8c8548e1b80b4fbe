"""Table sources: declared schemas and current-row views of the catalog."""
