"""DataFrame-level operators: columns, nulls, statistics, nesting, ranking,
redistribution, catalog tables and stored-table upkeep."""
