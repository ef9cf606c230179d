"""Convert the change feed of multi-valued legacy records to tables and back."""
