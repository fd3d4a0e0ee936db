"""DataFrame-to-DataFrame operators: relational, aggregates, cells, documents and search."""
