"""Read-only checks of pending requests and of rules that the service defines but does not enforce.

The service keeps no role history, so past actions are evaluated against current memberships.
"""
