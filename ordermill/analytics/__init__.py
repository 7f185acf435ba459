"""Business analytics built on order lines and data marts."""
