"""Models trained on the request queue's history."""
