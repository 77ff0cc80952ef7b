"""Generic DataFrame operators and models, parameterised by column names and thresholds."""
