"""Rating models: boosted trees, collaborative filtering, clustering, tuning and experiments."""
