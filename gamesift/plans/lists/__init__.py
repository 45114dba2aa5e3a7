"""Maintenance of the temporary user list and publishing of user lists to the event vendor."""
