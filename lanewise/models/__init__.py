"""Feature vectors, player roles and win prediction."""
