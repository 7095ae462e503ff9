"""Writers of pipe-separated reports, matrices and slices."""
