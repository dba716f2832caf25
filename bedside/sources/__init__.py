"""Reading and writing: patient documents, the bed roster, the versioned
reading history, CSV exports and the raw export feed."""
