"""Aggregate views of activity, moderation and the points economy. Days and weeks are UTC."""
