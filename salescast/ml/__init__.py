"""Model settings, boosted-tree training and scoring, and the model store."""
