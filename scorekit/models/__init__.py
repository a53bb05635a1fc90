"""Model training and scoring on DataFrames."""
