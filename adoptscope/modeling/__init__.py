"""Training sets, folds, class weights, scoring and the random-forest search."""
