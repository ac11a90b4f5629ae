"""DataFrame transformations used to build the recommender."""
