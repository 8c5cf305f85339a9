"""DataFrame-to-DataFrame operators. They do not read or write tables and can be chained with `DataFrame.transform`."""
