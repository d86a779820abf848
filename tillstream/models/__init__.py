"""Models trained on the landed invoice lines."""
