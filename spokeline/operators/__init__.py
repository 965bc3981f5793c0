"""DataFrame -> DataFrame operators. Column names are parameters wherever a table shape varies."""
