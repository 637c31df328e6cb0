"""Plans: the warehouse, its loads, the star view and reports over the data."""
