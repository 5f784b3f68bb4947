"""Feed readers and persistence of outputs to shared storage."""
