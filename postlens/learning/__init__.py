"""Models trained on posts, and classifier evaluation against hand labels."""
