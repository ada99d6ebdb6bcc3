"""Transform feeds into the data model: cast types, merge the catalog, and build price history and the four tables."""
