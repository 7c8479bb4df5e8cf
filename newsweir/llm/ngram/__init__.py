"""Text scoring with an n-gram language model stored as Elias-Fano tries and sharded across the cluster."""
