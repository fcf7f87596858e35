"""DataFrame -> DataFrame operators on change rows and topic records."""
