"""K-Means on purchase and engagement features, with model selection, evaluation and labelling."""
