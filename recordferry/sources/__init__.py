"""Readers and writers: input tables, the keyed store, output datasets, databases and workbooks."""
