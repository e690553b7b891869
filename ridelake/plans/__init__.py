"""Jobs: the monthly lake refresh and the named report queries."""
