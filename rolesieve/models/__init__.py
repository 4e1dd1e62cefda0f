"""Text features, classifiers and their evaluation."""
