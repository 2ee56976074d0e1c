"""Graph analytics on friendships and point transfers."""
