"""Read-only analyses of the archives, implemented as DataFrame transformations."""
