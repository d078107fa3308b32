"""Generic DataFrame transformations, independent of the sales report domain."""
