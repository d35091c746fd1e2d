"""Writers, part naming, manifests, publishing and the run audit table."""
