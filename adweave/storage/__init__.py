"""Storage for results: scratch tables, restartable stores, output folders and databases."""
