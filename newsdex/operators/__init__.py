"""DataFrame -> DataFrame building blocks of the entity index."""
