"""DataFrame -> DataFrame operators.  None of them collects data or changes
session settings; each returns a lazy plan for Catalyst to optimize."""
