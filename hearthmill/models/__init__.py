"""Fitted models: forests, ridge text models, the hybrid imputer, price models and clustering."""
