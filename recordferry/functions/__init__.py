"""Native Spark column expressions that neither trigger jobs nor run Python on rows."""
