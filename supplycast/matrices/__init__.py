"""The four feature matrices used for model training and scoring, assembled from the feature blocks."""
