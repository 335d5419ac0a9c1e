"""Change history and point-in-time versions of accidents and localities across deliveries."""
