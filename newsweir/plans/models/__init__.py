"""Models trained on the whole store. State that scales with the data, such as a vocabulary, stays in DataFrames."""
