"""Graph jobs over reply trees, linked accounts, subscriptions and tags."""
