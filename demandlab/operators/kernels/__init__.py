"""NumPy model kernels applied per Arrow batch of item series."""
