"""Apply and track portfolio revisions made after initial entry."""
