"""DataFrame-to-DataFrame operators for collection, corpus work, training and scoring."""
