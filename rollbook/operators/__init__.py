"""DataFrame transformations that make up the daily snapshot pipeline."""
