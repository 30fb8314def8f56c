"""DataFrame operators: profiling, cleaning, encoding, correlation, joins,
row selection, nearest neighbours, validation and snapshot merging."""
