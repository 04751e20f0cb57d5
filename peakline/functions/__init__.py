"""Column expressions shared by the operators: price cleaning and class labels,
white space and date layouts of raw lines, allocation shares, scores and draws."""
