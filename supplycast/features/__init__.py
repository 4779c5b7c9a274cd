"""Feature blocks. Most take distinct anchors and return one row of features for each."""
