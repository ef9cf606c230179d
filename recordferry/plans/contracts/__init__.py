"""Jobs that infer a contract for user-supplied tables and nest the tables according to it."""
