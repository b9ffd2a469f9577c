"""Models that impute missing values in the feed; each can be saved and applied to new stations."""
