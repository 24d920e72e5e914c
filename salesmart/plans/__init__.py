"""Domain logic as pure DataFrame functions."""
