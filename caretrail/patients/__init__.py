"""Patient-level jobs: identity resolution, history and outreach."""
