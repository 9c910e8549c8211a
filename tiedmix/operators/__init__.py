"""Table-level operators that take DataFrames and models and return DataFrames or fit results."""
