"""Price and catalog jobs that consume the product event topic."""
