"""Table-in/table-out operators built from DataFrame transformations."""
