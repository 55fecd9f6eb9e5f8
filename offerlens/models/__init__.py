"""Machine learning models. Each trains on the cluster, keeps a holdout set, and returns predictions to evaluate."""
