"""Rating regressors and excellent-listing classifiers, with validation and hyperparameter search."""
