"""DataFrame-to-DataFrame operators. None of them performs I/O or reads the clock."""
