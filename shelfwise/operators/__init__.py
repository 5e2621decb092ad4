"""DataFrame operators: each takes DataFrames and returns a DataFrame (or a
pair of them), never collecting rows to the driver."""
