"""Generic DataFrame operators that tolerate skewed keys."""
