"""Reading and publishing the service's tables."""
