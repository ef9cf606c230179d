"""Loading, nesting and validation of the sales schema."""
