"""The shop's tables, defined as DataFrame transformations with no reads or writes."""
