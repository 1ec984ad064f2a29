"""Table operators: each function takes DataFrames and returns DataFrames."""
