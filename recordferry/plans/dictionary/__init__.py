"""Publishing, modelling and auditing the versioned data dictionary."""
