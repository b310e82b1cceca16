"""DataFrame-to-DataFrame operators: cleaning, profiling, features, model,
metrics and messages. Column names are arguments, so each operator works on
any table with suitable columns."""
