"""Jobs that validate exports and publish invoice lines as keyed messages."""
