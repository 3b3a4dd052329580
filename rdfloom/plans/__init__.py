"""Plans: the node and relationship tables, the import jobs and the reports over the graph."""
