"""Jobs that build the master table from the sources, end to end or one step at a time."""
