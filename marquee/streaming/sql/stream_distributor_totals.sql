SELECT * FROM ${dim_distributors}
