"""Table loads, the whole-warehouse run and reports over the loaded warehouse."""
