"""Pattern mining on listening data: sequences, similarity and clustering."""
